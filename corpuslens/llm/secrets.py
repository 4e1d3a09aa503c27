"""Finding secrets in texts, with a ledger of what has been scanned.

Texts are addressed by their content. The ledger has a row for each text and
rule version that was scanned, with the places found. A scan reads only texts
that the ledger lacks for some rule, and the findings go to every document
that holds the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslens.session import scratch_path, table_path


class Rule(NamedTuple):
    """A match counts if its capture ``group`` has ``least`` characters. Raise the version with any change."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


#: Characters of a text that are kept together while secrets are cut out of it.
BLOCK = 1024
#: The end of a line, also as it is written in JSON and in settings.
LINE_END = r"(?:\r?\n|(?:\\r)?\\n)"
#: A private key from its first line to its last. If the last one is missing, the key ends with the lines of base64 that follow.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:(?:{LINE_END}[A-Za-z-]++:\x20[^\r\n\\]*+)++{LINE_END})?+"
    rf"(?:(?:\s|\\[rn])*+[A-Za-z0-9+/=]{{40,}}+|{LINE_END}[\x20\t]*+[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:[\r\n\\\"']|\z)))*+)")

RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("issued", 2, r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|" + PRIVATE_KEY),
)

#: Matches are kept by their lengths and the gaps before them, in code points. ``counts`` tells whether a match is long enough.
LEDGER = "blob string, rule string, version int, matches array<struct<gap: int, length: int, counts: boolean>>"


def matches(text: Column, rule: Rule) -> Column:
    """All matches of a rule in order; matches and the gaps between them add up to the text."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    found = F.arrays_zip(whole.alias("whole"), checked.alias("checked"), F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(whole)).alias("between"))
    found = F.transform(found, lambda x: F.struct(F.length(x["between"]).alias("gap"), F.length(x["whole"]).alias("length"),
                                                  (F.length(x["checked"]) >= rule.least).alias("counts")))
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast("array<struct<gap: int, length: int, counts: boolean>>"))


def scan(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Bring the ledger up to date with the texts of ``docs`` (doc_id, text), and return all findings on them.

    Returns blob (SHA-256 of the text) and spans: kind, start and end, by start
    and then in the order of the rules. Texts without findings have no row. A
    run that stops leaves nothing or all of its findings; the next run scans what lacks.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    names = F.array(*[F.lit(r.kind) for r in rules])
    current = " or ".join(f"(rule = '{r.kind}' and version = {r.version})" for r in rules)
    known = spark.read.schema(LEDGER).parquet(ledger).filter(current)
    scanned = known.groupBy("blob").agg(F.collect_set("rule").alias("scanned"))
    texts = docs.select(blob_of(F.col("text")).alias("blob"), F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.coalesce("text", F.lit("")).alias("text"))
    unseen = (texts.groupBy("blob").agg(F.min("_id").alias("_id")).join(scanned, "blob", "left")
              .withColumn("open", F.array_except(names, F.coalesce("scanned", F.array().cast("array<string>"))))
              .filter("size(open) > 0").select("blob", "_id", "open"))
    text = F.col("text")
    entries = F.array(*[F.struct(F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version"),
                                 F.when(F.array_contains("open", r.kind), matches(text, r)).alias("matches")) for r in rules])
    (texts.join(unseen, ["blob", "_id"]).select("blob", F.inline(F.filter(entries, lambda e: e["matches"].isNotNull())))
     .write.mode("append").parquet(ledger))
    rank = F.create_map(*[x for n, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(n))])
    # A stopped run may have entered a text twice.
    entered = spark.read.schema(LEDGER).parquet(ledger).filter(current).filter("size(matches) > 0").dropDuplicates(["blob", "rule"])
    placed = entered.select("blob", "rule", F.posexplode("matches").alias("n", "match")).select("blob", "rule", "n", "match.*")
    so_far = Window.partitionBy("blob", "rule").orderBy("n")
    found = (placed.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int")).filter("counts")
             .select("blob", rank[F.col("rule")].alias("rank"), F.col("rule").alias("kind"), (F.col("end") - F.col("length")).alias("start"), "end"))
    spans = F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind")))
    return found.groupBy("blob").agg(F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("spans"))


def blob_of(text: Column) -> Column:
    """The address of a text; a null text is an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def redact(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in a text replaced by ``mark``; n_chars, if there is such a column, follows the text.

    Null texts stay null. Repeated texts and rows are all masked alike, and no row is lost or added.
    """
    spans = scan(docs, ledger, rules).select("blob", F.posexplode("spans").alias("n", "span")).select("blob", "n", "span.start", "span.end")
    earlier = Window.partitionBy("blob").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    # What stays is the text between spans. Those that overlap get one mark.
    gaps = spans.withColumn("at", F.coalesce(F.max("end").over(earlier), F.lit(0))).groupBy(F.col("blob").alias("_blob")).agg(
        F.array_sort(F.collect_list(F.when(F.col("start") >= F.col("at"), F.struct("at", "start")))).alias("_gaps"), F.max("end").alias("_end"))
    # A piece is cut out of the blocks it lies in, not by counting through all the text before it.
    blocks = F.regexp_extract_all("row.text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    rows = (docs.select(F.struct("*").alias("row"), blob_of(F.col("text")).alias("_blob")).join(gaps, "_blob", "left")
            .withColumn("_blocks", F.when(F.col("_gaps").isNotNull(), blocks)))

    def piece(start: Column, end: Column) -> Column:
        def part(n: Column) -> Column:
            first = F.greatest(start - n * BLOCK, F.lit(0))
            return F.get("_blocks", n).substr(first + 1, F.least(end - n * BLOCK, F.lit(BLOCK)) - first)
        numbers = F.sequence((start / BLOCK).cast("int"), (end / BLOCK).cast("int"))
        return F.array_join(F.transform(numbers, part), "")

    pieces = F.concat(F.transform("_gaps", lambda g: piece(g["at"], g["start"])), F.array(piece(F.col("_end"), F.length("row.text"))))
    rows = rows.withColumn("_text", F.when(F.col("_gaps").isNotNull(), F.array_join(pieces, mark)).otherwise(F.col("row.text")))
    own = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        own["n_chars"] = F.when(F.col("_gaps").isNotNull(), F.length("_text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return rows.select(*[own.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def scanned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All secrets in all documents, with counts and a digest of the assigned, access-key and hexadecimal ones."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    found = scan(docs, scratch_path(spark, "secret-ledger"))
    rows = docs.select("doc_id", blob_of(F.col("text")).alias("blob")).join(found, "blob", "left")
    spans = F.coalesce("spans", F.array().cast("array<struct<kind: string, start: int, end: int>>"))

    def joined(s: Column) -> Column:
        return F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda x: x["kind"].isin(*kinds))

    base = ("assign", "access", "hex")
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in base]
    return rows.select("doc_id", *counts, F.sha2(joined(of(*base)), 256).alias("base_sha256"), joined(spans).alias("spans"))
