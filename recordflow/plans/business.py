"""Business listing snapshots: current state, history and opening hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.hours import open_close_minutes, open_minutes
from recordflow.operators.latest import latest_by_key
from recordflow.specs import BUSINESS, DAY_FIELDS

LINE_ORDER = ("file_ts", "path", "line_no")
HISTORY_COLUMNS = ("name", "stars", "review_count", "is_open", "categories")


def business_latest_state(business_data: DataFrame) -> DataFrame:
    """One current row per business: its version from the latest line.

    The latest line has the greatest (file_ts, path, line_no); rejected
    lines never take part, and a business missing from a later snapshot
    keeps its last version.  ``updated_ts`` is that line's file_ts.
    """
    values = [c for c in BUSINESS.columns if c != "business_id"] + list(LINE_ORDER)
    latest = latest_by_key(business_data, ["business_id"], LINE_ORDER, values)
    return latest.select(*BUSINESS.columns, F.col("file_ts").alias("updated_ts"))


def _versions(business_data: DataFrame) -> DataFrame:
    """Distinct consecutive versions of each business, one per snapshot at most."""
    per_snapshot = latest_by_key(
        business_data, ["business_id", "file_ts"], ["path", "line_no"],
        [c for c in BUSINESS.columns if c != "business_id"],
    )
    w = Window.partitionBy("business_id").orderBy("file_ts")
    content = F.struct(*[F.col(c) for c in BUSINESS.columns if c != "business_id"])
    prev = F.lag(content).over(w)
    changed = per_snapshot.withColumn("_rf_prev_same", F.coalesce(prev.eqNullSafe(content), F.lit(False)))
    return changed.where(~F.col("_rf_prev_same")).drop("_rf_prev_same")


def business_history(business_data: DataFrame) -> DataFrame:
    """Validity intervals of each business listing, one row per distinct version.

    Within a snapshot (file_ts) the line with the greatest (path, line_no)
    counts; a version equal in all columns to the one before it is not new.
    ``valid_to`` is the next version's ``valid_from``; the last is current.
    The window runs per business over at most one row per snapshot.
    """
    versions = _versions(business_data)
    w = Window.partitionBy("business_id").orderBy("file_ts")
    nxt = F.lead("file_ts").over(w)
    return versions.select(
        "business_id",
        F.col("file_ts").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        *HISTORY_COLUMNS,
    )


def business_closures(history: DataFrame) -> DataFrame:
    """Versions where a business went from open (1) to closed (0)."""
    w = Window.partitionBy("business_id").orderBy("valid_from")
    prev_open = F.lag("is_open").over(w)
    prev_from = F.lag("valid_from").over(w)
    marked = history.select(
        "business_id", "valid_from", "is_open", prev_open.alias("_po"), prev_from.alias("_pf")
    )
    return marked.where((F.col("is_open") == 0) & (F.col("_po") == 1)).select(
        "business_id", F.col("valid_from").alias("closed_seen"), F.col("_pf").alias("last_open_seen")
    )


def business_weekly_hours(latest: DataFrame) -> DataFrame:
    """Days open, minutes open per week and unusable day texts, from current hours."""
    has_hours = latest.where(F.col("hours").isNotNull())
    per_day = has_hours.select(
        "business_id",
        *[F.col("hours")[d].alias(f"_t{i}") for i, d in enumerate(DAY_FIELDS)],
        *[open_minutes(F.col("hours")[d]).alias(f"_m{i}") for i, d in enumerate(DAY_FIELDS)],
    )
    n = len(DAY_FIELDS)
    minutes = [F.col(f"_m{i}") for i in range(n)]
    texts = [F.col(f"_t{i}") for i in range(n)]
    days_open = sum((F.when(m.isNotNull(), 1).otherwise(0) for m in minutes), F.lit(0))
    weekly = sum((F.coalesce(m, F.lit(0)) for m in minutes), F.lit(0))
    bad = sum((F.when(t.isNotNull() & m.isNull(), 1).otherwise(0) for t, m in zip(texts, minutes)), F.lit(0))
    return per_day.select(
        "business_id",
        days_open.cast("bigint").alias("days_open"),
        weekly.cast("bigint").alias("weekly_minutes"),
        bad.cast("bigint").alias("bad_days"),
    )


def open_businesses_at(latest: DataFrame, day: str = "Saturday", time: str = "10:30") -> DataFrame:
    """Businesses whose current hours on ``day`` include ``time`` (HH:MM)."""
    if day not in DAY_FIELDS:
        raise ValueError(f"unknown day {day!r}")
    hh, mm = (int(x) for x in time.split(":"))
    at = hh * 60 + mm
    oc = open_close_minutes(F.col("hours")[day])
    overnight = oc["close"] <= oc["open"]
    is_open_then = F.when(overnight, oc["open"] <= at).otherwise((oc["open"] <= at) & (F.lit(at) < oc["close"]))
    return latest.where(oc.isNotNull() & is_open_then).select("business_id", "name", "city", "is_open")


def project_business_hours(business_data_with_id: DataFrame) -> DataFrame:
    """One text per weekday of each loaded business line's hours record."""
    return business_data_with_id.select(
        "line_id",
        "business_id",
        F.col("hours").isNull().alias("hours_null"),
        *[F.col("hours")[d].alias(d) for d in ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")],
    )


def business_snapshot_changes(business_data: DataFrame) -> DataFrame:
    """Per listing snapshot: businesses listed, new, changed, unchanged and dropped since the one before.

    A business is listed in a snapshot when it has a data row with that
    file_ts; it is new in its first snapshot, changed when its version
    differs from its version in the previous snapshot that listed it, and
    dropped from a snapshot when the snapshot just before listed it and this
    one does not.  Each business contributes one row per snapshot, so the
    per-business window is bounded by the number of snapshots.
    """
    per_snapshot = latest_by_key(
        business_data, ["business_id", "file_ts"], ["path", "line_no"],
        [c for c in BUSINESS.columns if c != "business_id"],
    )
    content = F.struct(*[F.col(c) for c in BUSINESS.columns if c != "business_id"])
    snapshots = per_snapshot.select("file_ts").distinct()
    order = Window.orderBy("file_ts")
    ranked = snapshots.select("file_ts", F.row_number().over(order).alias("_snap"))
    w = Window.partitionBy("business_id").orderBy("file_ts")
    marked = per_snapshot.join(F.broadcast(ranked), "file_ts").select(
        "business_id", "file_ts", "_snap",
        F.lag(content).over(w).alias("_prev"), content.alias("_cur"), F.lag("_snap").over(w).alias("_prev_snap"),
    )
    counts = marked.groupBy("file_ts", "_snap").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("_prev_snap").isNull()).alias("new"),
        F.count_if(F.col("_prev_snap").isNotNull() & ~F.col("_prev").eqNullSafe(F.col("_cur"))).alias("changed"),
        F.count_if(F.col("_prev_snap").isNotNull() & F.col("_prev").eqNullSafe(F.col("_cur"))).alias("unchanged"),
    )
    nxt = F.lead("_snap").over(w)
    gone = marked.select("_snap", nxt.alias("_next")).where(F.col("_next").isNull() | (F.col("_next") > F.col("_snap") + 1))
    dropped = gone.groupBy((F.col("_snap") + 1).alias("_snap")).agg(F.count(F.lit(1)).alias("dropped"))
    return counts.join(dropped, "_snap", "left").join(ranked.select("_snap"), "_snap").select(
        F.col("file_ts").alias("snapshot_ts"), "listed", "new", "changed", "unchanged",
        F.coalesce(F.col("dropped"), F.lit(0)).cast("bigint").alias("dropped"),
    )
