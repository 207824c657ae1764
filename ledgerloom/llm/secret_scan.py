"""Secrets in whole texts, told apart by how many owners share them.

A credential that turns up with many owners is a copied example; one that only a single owner has
looks live, and is also looked for where it stands bare in other texts. Patterns are matched and positions derived with SQL functions only: the lengths of the
text before each match and of the match itself add up to its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import written

#: Kinds in the order in which spans at the same place are listed: a pattern whose first group is
#: the secret, the fewest characters it must have, and the text that replaces it.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
#: Bare runs that may be copies of a secret: letters and digits mixed, so ordinary words are none.
COPY = (r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*[0-9])(?=[0-9+/_.-]*[A-Za-z])([A-Za-z0-9+/_.-]{7,}[A-Za-z0-9+/_-]={0,2})", 8)
PATTERNS = [*KINDS.values(), COPY]
#: Owners from which on a secret counts as a copied example.
EXAMPLE_OWNERS = 3
MASK = "<secret>"


def _hits_of(text: Column, kind: int, pattern: str) -> Column:
    """Matches of one pattern: kind, place in order, characters before, length and secret."""
    before = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    hits = F.transform(F.arrays_zip(before.alias("b"), whole.alias("w"), values.alias("v")),
                       lambda x, i: F.struct(
                           F.lit(kind).alias("kind"), i.alias("place"), F.length(x["b"]).alias("before"),
                           F.length(x["w"]).alias("length"), x["v"].alias("value")))
    # the piece after the last match has no match of its own
    return F.when(text.rlike(pattern), F.filter(hits, lambda x: x["length"].isNotNull()))


def _hits(text: Column, patterns: list[tuple[str, int]]) -> Column:
    """The matches of all patterns."""
    nothing = F.array().cast("array<struct<kind:int,place:int,before:int,length:int,value:string>>")
    return F.concat(*(F.coalesce(_hits_of(text, k, pattern), nothing)
                      for k, (pattern, _) in enumerate(patterns)))


def _findings(scanned: DataFrame) -> DataFrame:
    """One row for each secret of a scanned row: ``row``, ``owner``, ``repository``, ``kind``,
    ``start``, ``end`` and the digest ``secret``, for which a full stop behind the secret doesn't count."""
    order = Window.partitionBy("row", "h.kind").orderBy("h.place")
    least = F.element_at(F.array(*(F.lit(n) for _, n in PATTERNS)), F.col("kind") + 1)
    return (scanned.where(F.size("hits") > 0)
            .select("row", "owner", "repository", F.explode("hits").alias("h"))
            .withColumn("end", F.sum(F.col("h.before") + F.col("h.length")).over(order))
            .select("row", "owner", "repository", "h.kind",
                    (F.col("end") - F.col("h.length")).alias("start"), "end", "h.value")
            .where(F.length("value") >= least)
            .withColumn("secret", F.sha2(F.rtrim("value", F.lit(".")), 256)).drop("value"))


def _with_copies(findings: DataFrame) -> DataFrame:
    """The findings of KINDS, and of the bare runs those that equal one of them and lie outside all others."""
    base, bare = (findings.where(where) for where in (F.col("kind") < len(KINDS), F.col("kind") == len(KINDS)))
    known = written(base.select("secret").distinct(), "known")
    taken = base.select(F.col("row").alias("at"), F.col("start").alias("a"), F.col("end").alias("b"))
    bare = bare.join(known, "secret").select(findings.columns)
    return base.unionByName(bare.join(taken, (F.col("row") == F.col("at")) & (F.col("start") < F.col("b")) & (F.col("a") < F.col("end")), "left_anti"))


def _judged(findings: DataFrame, example_owners: int) -> DataFrame:
    """The findings with ``owners``, those that share the secret (1 below ``example_owners``), and
    ``live``. Only widely shared secrets, which are few, take part in the join."""
    examples = written(
        findings.groupBy("secret", "owner", "repository").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("secret").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
        .where(F.col("owners") >= example_owners), "examples")
    return (findings.join(examples, "secret", "left")
            .withColumn("live", F.col("owners").isNull()))


def scan(docs: DataFrame, text_column: str = "text", owner_column: str = "source",
         repository_column: str = "source", keep: tuple[str, ...] = ("doc_id",), only_hits: bool = False,
         example_owners: int = EXAMPLE_OWNERS, copies: bool = False) -> tuple[DataFrame, DataFrame]:
    """Scanned rows and their secrets.

    The first table has the struct ``doc`` of the ``keep`` columns and a ``row`` number for each row
    of ``docs`` (with ``only_hits``, for those with a match). The second has one row for each secret: ``row``,
    ``kind`` (place in KINDS), ``start`` and ``end`` in code points, its digest ``secret``, the
    ``owners`` and ``repositories`` of copied examples, and ``live``. A null text is empty. Rows
    without an owner count as one owner together. With ``copies``, live secrets are also found where they
    stand bare, as a further kind; whoever has a bare copy counts as an owner. Repeated rows are scanned one
    by one, and an empty table gives two empty ones.
    """
    hits = _hits(F.coalesce(F.col(text_column), F.lit("")), PATTERNS if copies else PATTERNS[:-1])
    rows = docs.select(F.struct(*keep).alias("doc"), F.col(owner_column).alias("owner"),
                       F.col(repository_column).alias("repository"), hits.alias("hits"))
    if only_hits:
        rows = rows.where(F.size("hits") > 0)
    scanned = written(rows.withColumn("row", F.monotonically_increasing_id()), "scanned")
    findings = written(_findings(scanned), "findings")
    if copies:
        findings = written(_with_copies(findings), "copies")
    return scanned.select("row", "doc"), _judged(findings, example_owners).where((F.col("kind") < len(KINDS)) | F.col("live"))


def masked(docs: DataFrame, text_column: str = "text", owner_column: str = "source",
           repository_column: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``docs`` with every live secret replaced by MASK; copied examples stay, as do all rows."""
    matched = F.lit(False)
    for pattern, _ in KINDS.values():
        matched = matched | F.coalesce(F.col(text_column), F.lit("")).rlike(pattern)
    scanned, findings = scan(docs.where(matched), text_column, owner_column, repository_column,
                             tuple(docs.columns), True, example_owners)
    spans = (findings.where("live").groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
    text = F.col("doc")[text_column]
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    # overlapping spans of several kinds are masked once
    cut = F.aggregate("spans", start, lambda s, x: F.struct(
        F.greatest(s["at"], x["end"]).alias("at"),
        F.when(x["start"] >= s["at"], F.concat(s["parts"], F.array(
            F.substring(text, (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int")), F.lit(MASK))))
        .otherwise(s["parts"]).alias("parts")))
    clean = F.concat(F.array_join(cut["parts"], ""),
                     F.substring(text, (cut["at"] + 1).cast("int"), F.length(text)))
    changed = scanned.join(spans, "row", "left").select(*(
        F.when(F.col("spans").isNull(), text).otherwise(clean).alias(c) if c == text_column
        else F.col("doc")[c].alias(c) for c in docs.columns))
    return docs.where(~matched).unionByName(changed)


def secrets_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of each document: counts by kind, their spans with and without bare copies, and how many look live."""
    scanned, findings = scan(spark.read.parquet(f"{base}/documents.parquet"), copies=True)
    name = F.element_at(F.array(*map(F.lit, [*KINDS, "copy"])), F.col("kind") + 1)
    mine = findings.groupBy("row").agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{kind}") for k, kind in enumerate([*KINDS, "copy"])),
        F.count_if("live").alias("n_live"),
        F.sort_array(F.collect_list(F.struct("start", "kind", F.concat_ws(":", name, "start", "end").alias("span"))))
        .alias("found"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    joined = lambda found: F.coalesce(F.array_join(F.transform(found, lambda x: x["span"]), ","), F.lit(""))
    base_spans = joined(F.filter("found", lambda x: x["kind"] < len(KINDS)))
    return scanned.join(mine, "row", "left").select(
        "doc.doc_id", *(number(f"n_{kind}") for kind in KINDS), F.sha2(base_spans, 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"), number("n_live"), number("n_copy"))
