"""Record specs: the declared shape of each kind of JSON record.

A spec is an ordered list of fields.  Each field names its output column,
the JSON key it is read from, its type and whether it is required.  The
same spec drives parsing, validation, projection and the sink schema, so
a load can never take rows of one kind and the schema of another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Day names of the opening-hours record, in the declared column order.
DAY_FIELDS = ("Monday", "Tuesday", "Friday", "Wednesday", "Thursday", "Sunday", "Saturday")

STRING = "string"
DOUBLE = "double"
BIGINT = "bigint"
HOURS = "hours"

_SPARK_TYPES = {
    STRING: T.StringType(),
    DOUBLE: T.DoubleType(),
    BIGINT: T.LongType(),
    HOURS: T.StructType([T.StructField(d, T.StringType(), True) for d in DAY_FIELDS]),
}


@dataclass(frozen=True)
class Field:
    """One output column and the JSON key that feeds it."""

    name: str
    dtype: str = STRING
    required: bool = False
    key: str | None = None

    @property
    def source_key(self) -> str:
        return self.key if self.key is not None else self.name

    @property
    def spark_type(self) -> T.DataType:
        return _SPARK_TYPES[self.dtype]


@dataclass(frozen=True)
class RecordSpec:
    """An ordered set of fields that a JSON object must provide.

    With ``optional_keys`` only the keys of required fields must be there; the others count as null when absent.
    """

    kind: str
    fields: tuple[Field, ...]
    optional_keys: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def source_keys(self) -> list[str]:
        return [f.source_key for f in self.fields]

    @property
    def expected_keys(self) -> list[str]:
        return [f.source_key for f in self.fields if f.required or not self.optional_keys]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, not f.required) for f in self.fields])

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)


REVIEW = RecordSpec(
    "review",
    (
        Field("review_id", required=True),
        Field("user_id", required=True),
        Field("business_id", required=True),
        Field("stars", DOUBLE),
        Field("date"),
        Field("text"),
        Field("useful", BIGINT),
        Field("funny", BIGINT),
        Field("cool", BIGINT),
    ),
)

BUSINESS = RecordSpec(
    "business",
    (
        Field("business_id", required=True),
        Field("name"),
        Field("address"),
        Field("city"),
        Field("state"),
        Field("postal_code"),
        Field("latitude", DOUBLE),
        Field("longitude", DOUBLE),
        Field("stars", DOUBLE),
        Field("review_count", BIGINT),
        Field("is_open", BIGINT),
        Field("categories"),
        Field("hours", HOURS),
    ),
)

# COVID feature records: every column is a nullable string; seven JSON keys
# contain spaces and are renamed with underscores.
COVID = RecordSpec(
    "covid",
    (
        Field("business_id"),
        Field("highlights"),
        Field("delivery_or_takeout", key="delivery or takeout"),
        Field("Grubhub_enabled", key="Grubhub enabled"),
        Field("Call_To_Action_enabled", key="Call To Action enabled"),
        Field("Request_a_Quote_Enabled", key="Request a Quote Enabled"),
        Field("Covid_Banner", key="Covid Banner"),
        Field("Temporary_Closed_Until", key="Temporary Closed Until"),
        Field("Virtual_Services_Offered", key="Virtual Services Offered"),
    ),
)

SPECS = {s.kind: s for s in (REVIEW, BUSINESS, COVID)}

# The error table's default schema: one text column.
ERROR_SCHEMA = T.StructType([T.StructField("error", T.StringType(), True)])

# Error kinds, in the order the rules are applied.
ERROR_KINDS = (
    "invalid_utf8",
    "malformed_json",
    "not_an_object",
    "missing_key",
    "required_null",
    "type_mismatch",
    "unknown_field",
)


def spec_for(kind: str) -> RecordSpec:
    """Return the built-in spec for a record kind (review, business or covid)."""
    try:
        return SPECS[kind]
    except KeyError:
        raise ValueError(f"unknown record kind {kind!r}; expected one of {sorted(SPECS)}") from None
