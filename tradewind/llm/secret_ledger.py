"""Secret scans that read each text once, whatever the number of places it is in.

Every version of a text is addressed by its content.  A ledger remembers which
addresses were scanned under which version of the rules; a scan reads only the
pairs it doesn't hold yet, and findings are joined back to all places of a
text.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.common import read_table
from tradewind.session import scratch_path

#: The rules, in the order that breaks ties: pattern, group with the secret, least length of that group.
RULES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 18),
    "hex": (r"([0-9a-f]+)", 1, 16),
}
#: Cheap tests that hold wherever a rule can find something.
HINTS = {"assign": r"""[dDtTnNyY]["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""", "access": r"AKIA[A-Z0-9]{14}", "hex": r"[0-9a-f]{16}"}
#: Goes up whenever a rule changes; findings under older versions are not used.
RULES_VERSION = 1
SPAN = "struct<kind:string,order:int,start:int,end:int>"
LEDGER = f"blob string, rules int, spans array<{SPAN}>"


def _spans(text: Column, kind: str) -> Column:
    """Spans of one rule in a text, as code points with the end exclusive.

    Spark gives what a pattern matched and what lies between, but no places;
    they follow from the lengths of both.
    """
    pattern, group, least = RULES[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    secret = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.split(text, pattern, -1)
    pieces = F.zip_with(F.zip_with(found, secret, lambda f, s: F.struct(F.char_length(f).alias("size"), (F.char_length(s) >= least).alias("kept"))),
                        F.slice(between, F.lit(1), F.size(found)), lambda f, b: F.struct(F.char_length(b).alias("gap"), f["size"].alias("size"), f["kept"].alias("kept")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        end = begin + piece["size"]
        span = F.struct(F.lit(kind).alias("kind"), F.lit(list(RULES).index(kind)).alias("order"), begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(piece["kept"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(pieces, start, step, lambda state: state["spans"])
    return F.when(text.rlike(HINTS[kind]), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_secrets(text: Column) -> Column:
    """All secrets of a text, ordered by start and then by rule."""
    found = reduce(F.concat, (_spans(text, kind) for kind in RULES))
    place = lambda s: F.struct(s["start"], s["order"])
    return F.array_sort(found, lambda a, b: F.when(place(a) < place(b), -1).when(place(a) > place(b), 1).otherwise(0))


def address(text: Column) -> Column:
    """Content address of a text; a null text has that of an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_new(texts: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows ``(blob, rules, spans)`` for the texts that ``ledger`` lacks under today's rules.

    ``texts`` has one column ``text`` and may repeat its rows.
    """
    blobs = texts.select(address(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules") == RULES_VERSION).select("blob"), "blob", "left_anti")
    return blobs.dropDuplicates(["blob"]).select("blob", F.lit(RULES_VERSION).alias("rules"), find_secrets(F.col("text")).alias("spans"))


def scan_documents(docs: DataFrame, ledger_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, blob, spans)`` for every document, after adding new texts to the ledger at ``ledger_path``.

    The ledger is a Parquet table, made on first use.  Repeated rows and copies
    of a text get the same spans.  A null text counts as empty.
    """
    spark = docs.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger_path)
    known = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    ledger = spark.read.schema(LEDGER).parquet(ledger_path) if known else None
    scan_new(docs.select(docs[text_col].alias("text")), ledger).write.mode("append").parquet(ledger_path)
    found = spark.read.schema(LEDGER).parquet(ledger_path).where((F.col("rules") == RULES_VERSION) & (F.size("spans") > 0))
    places = docs.select(docs[id_col].cast("long").alias("doc_id"), address(docs[text_col]).alias("blob"))
    return places.join(found.dropDuplicates(["blob"]).select("blob", "spans"), "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))


def mask_secrets(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    kept = lambda state, span: F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
    step = lambda state, span: F.struct(
        F.greatest(state["at"], span["end"]).alias("at"),
        F.when((span["start"] < state["at"]) & (state["at"] > 0), state["text"]).otherwise(F.concat(state["text"], kept(state, span), F.lit(mask))).alias("text"))
    masked = F.aggregate(spans, start, step, lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each kind, and where."""
    found = scan_documents(read_table(spark, folder, "documents"), scratch_path(spark, "ledger"))
    written = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(of, RULES), F.sha2(written, 256).alias("base_sha256"), written.alias("spans"))
