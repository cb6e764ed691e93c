import hashlib
import random

from pyspark.sql import functions as F

from recordflow.llm import merkle, queries


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes):
    """Root of a list of digests, and for each of them the digests beside its way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = range(place // 8 * 8, min(place // 8 * 8 + 8, len(nodes)))
            proofs[i] += [nodes[k] for k in run if k != place]
        nodes = [h(*nodes[i: i + 8]) for i in range(0, len(nodes), 8)]
        at = [place // 8 for place in at]
    return nodes[0], proofs


def plain_manifest(rows):
    """{id: (leaf, subroot, root, digest of the proof)} of rows (id, tree, text)."""
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for i, tree, text in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        leaves.setdefault(tree, []).append((i, h(part(i), part(tree), part(text))))
    trees = [(members, *plain_tree([leaf for _, leaf in members])) for members in leaves.values()]
    root, above = plain_tree([subroot for _, subroot, _ in trees])
    return {i: (leaf, subroot, root, h(*proof, *top)) for (members, subroot, proofs), top in zip(trees, above)
            for (i, leaf), proof in zip(members, proofs)}


def manifest_of(df, tree="tree"):
    leaf = merkle.leaf_digest(*[F.col(c) for c in ("id", tree, "text")])
    return merkle.build_manifest(df.withColumn("leaf", leaf), "id", tree)


def test_proofs_match_plain_python(spark):
    rng = random.Random(1)
    sizes = {"hot": 600, None: 65, "": 1, "é": 8, "z": 9, **{f"t{i}": i for i in range(1, 12)}}
    rows = [(i, tree, rng.choice([None, "", "Grüße", str(i)])) for i, tree in enumerate(t for t, n in sizes.items() for _ in range(n))]
    rng.shuffle(rows)
    proven = manifest_of(spark.createDataFrame(rows, "id bigint, tree string, text string")).prove().select(
        "row.*", "subroot", "root", merkle.proof_digest("path").alias("proof"), merkle.folded_root("leaf", "path").alias("folded"),
        merkle.folded_root(merkle.digest("leaf"), "path").alias("wrong")).collect()
    assert {r.id: (r.leaf, r.subroot, r.root, r.proof) for r in proven} == plain_manifest(rows)
    assert len(proven) == len(rows) and all(r.folded == r.root != r.wrong for r in proven)


def test_some_leaves_are_proven_alone(spark):
    rows = [(i, "ab"[i % 3 == 0], "x") for i in range(200)]
    manifest = manifest_of(spark.createDataFrame(rows, "id bigint, tree string, text string"))
    some = manifest.prove(manifest.leaves.where("row.id in (3, 150, 151)")).select(
        "row.id", merkle.proof_digest("path").alias("proof")).collect()
    expected = plain_manifest(rows)
    assert {r.id: r.proof for r in some} == {i: expected[i][3] for i in (3, 150, 151)}


def test_one_leaf_is_its_own_root(spark):
    (r,) = manifest_of(spark.createDataFrame([(5, None, "x")], "id bigint, tree string, text string")).prove().collect()
    assert r.root == r.subroot == r.row.leaf and r.path == []


def test_manifest_of_odd_rows(odd_docs, no_docs):
    named = odd_docs.withColumnsRenamed({"id": "place", "doc_id": "id"}).withColumn("tree", F.lit(1)).withColumn("width", F.lit(2))
    proven = manifest_of(named, "lang").prove().select("row.*", merkle.folded_root("row.leaf", "path").alias("folded"), "root").collect()
    assert len(proven) == odd_docs.count() and all(r.folded == r.root for r in proven)
    assert len({r.root for r in proven}) == 1
    assert manifest_of(no_docs.withColumnsRenamed({"id": "n", "doc_id": "id"}), "lang").prove().count() == 0


def test_changed_copies_do_not_match_the_manifest(spark):
    rows = [(1, "Same", "Same"), (2, "Changed", "changed"), (3, None, None), (4, None, ""), (5, "Lost", None), (6, "", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, copy string").selectExpr(
        "*", "'web' source", "if(doc_id < 3, 'en', null) lang", "length(text) n_chars")
    got = {r.doc_id: r for r in queries.check_copies(docs, "copy").collect()}
    assert {i: r.verified for i, r in got.items()} == {1: True, 2: False, 3: True, 4: False, 5: False, 6: True}
    assert all((r.folded_root == r.root) == r.verified for r in got.values())
