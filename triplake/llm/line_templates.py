"""Drop lines that recur across documents, also when some of their fields vary.

Lines are parsed like log messages. A tree of fixed depth puts lines with the
same number of tokens and the same leading tokens into one leaf; numbers are
variable fields from the start. A line's other tokens are compared with each
other by how many documents of the leaf have them at their place: the most
widely held ones, ``min_constant`` of all, are constant, with those held as
widely as the last of them. The rest are variable fields, however many documents
share one of their values, so a larger corpus does not split a template. Lines of
frequent templates are then set aside and the rest of their leaves is counted
again, until no template is found, so that a common one does not hide a rare one.
A template held by ``min_documents`` documents or more is boilerplate: the
document with the smallest id keeps its lines, all others lose them.

A line counts only if ``min_documents`` documents share each constant token, so
that different sentences with the same beginning are not taken for one.

Null texts stay null; empty lines stay. Rows that repeat a document id are one
document. A null id belongs to no document, and its text stays as it is. All
steps are DataFrame operations; lines seen in many documents are counted before they meet.
Lines are found again by their place in the text, so the work grows with a document's lines, not with their square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.frames import free_name, stored

LEADING_TOKENS = 3
NUMBER = r"[0-9]+(?:[.,:/-][0-9]+)*"


def _lines(text: Column) -> Column:
    """The lines of a text with a fixed sign for numbers and single spaces between tokens."""
    return F.split(F.regexp_replace(F.regexp_replace(text, NUMBER, "<*>"), r"[ \t\r]+", " "), "\n")


def _templates(tokens: DataFrame, min_documents: int, min_constant: float) -> DataFrame:
    """The lines whose template is frequent among the lines given: (leaf, line, template)."""
    shared = tokens.groupBy("leaf", "place", "token").agg(F.sum("n").alias("token_n")).where(F.col("token_n") >= min_documents)
    known = tokens.join(shared, ["leaf", "place", "token"]).groupBy("leaf", "line", "n", "size").agg(
        F.sort_array(F.collect_list(F.struct("token_n", "place", "token", "number")), asc=False).alias("known")
    )
    # The small difference keeps a share like 0.55 of 20 tokens from being rounded up to 12.
    needed = F.greatest(F.lit(1), F.ceil(F.col("size") * min_constant - 1e-9).cast("int"))
    least = F.get("known", needed - 1)["token_n"]
    constant = known.where(F.size("known") >= needed).select("leaf", "line", "n", F.filter("known", lambda x: x["token_n"] >= least).alias("constant"))
    places = F.array_sort(F.transform("constant", lambda x: F.struct(x["place"], x["token"])))
    lines = constant.where(F.exists("constant", lambda x: ~x["number"])).select("leaf", "line", "n", F.xxhash64("leaf", places).alias("template"))
    frequent = lines.groupBy("template").agg(F.sum("n").alias("template_n")).where(F.col("template_n") >= min_documents)
    return lines.join(frequent, "template").select("leaf", "line", "template")


def _once(array: Column) -> Column:
    """An array that is worked out once for a row, however often later expressions index it."""
    return F.explode(F.array(array))


def recurring_lines(docs: DataFrame, min_documents: int = 10, min_constant: float = 0.75) -> DataFrame:
    """The hashes of the lines that documents lose: (doc_id, line)."""
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    distinct = F.array_distinct(_lines(F.col("text")))
    held = texts.select("doc_id", F.posexplode(distinct).alias("place", "line")).select(
        "doc_id",
        "place",
        F.xxhash64("line").alias("line"),
        F.xxhash64(F.length("line") - F.length(F.replace("line", F.lit(" "))), F.substring_index("line", " ", LEADING_TOKENS)).alias("leaf"),
        (F.trim("line") != "").alias("real"),
    ).where("real").drop("real")
    held = stored(held, "line-hashes")

    # Only leaves with enough documents can hold a recurring template.
    lines = held.groupBy("leaf", "line").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min_by("place", "doc_id").alias("place"))
    leaves = lines.groupBy("leaf").agg(F.sum("n").alias("leaf_n")).where(F.col("leaf_n") >= min_documents)
    frequent = lines.join(leaves.select("leaf"), "leaf")

    # One document for each distinct line gives its tokens. Rows that repeat its id may have another text.
    wanted = frequent.groupBy("doc_id").agg(F.collect_list(F.struct("line", "leaf", "n", "place")).alias("wanted"))
    shown = texts.join(wanted, "doc_id").select("wanted", _once(distinct).alias("all"))
    tokens = (
        shown.select(F.inline(F.transform("wanted", lambda w: F.struct(w["line"], w["leaf"], w["n"], F.get("all", w["place"]).alias("shown")))))
        .toDF("line", "leaf", "n", "shown")
        .where(F.col("line") == F.xxhash64("shown"))
        .dropDuplicates(["line", "leaf"])
        .select("line", "leaf", "n", F.split("shown", " ").alias("tokens"))
        .select("line", "leaf", "n", F.size("tokens").alias("size"), F.posexplode("tokens").alias("place", "token"))
        .select("line", "leaf", "n", "size", "place", F.xxhash64("token").alias("token"), (F.col("token") == "<*>").alias("number"))
    )
    tokens, templates = stored(tokens, "line-tokens"), None
    while True:
        found = stored(_templates(tokens, min_documents, min_constant), "line-templates")
        if templates is not None and found.isEmpty():
            break
        templates = found if templates is None else templates.unionByName(found)
        # Without the lines found, the tokens of their leaves are counted anew; other leaves cannot change.
        left = tokens.join(found.select("leaf").distinct(), "leaf", "left_semi")
        tokens = stored(left.join(found.select("line"), "line", "left_anti"), "line-tokens")

    members = held.select("doc_id", "line").join(templates.select("line", "template"), "line")
    recurring = (
        members.groupBy("template", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("template").agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
    )
    return members.join(recurring, "template").where("doc_id != keeper").select("doc_id", "line").distinct()


def drop_recurring_lines(docs: DataFrame, min_documents: int = 10, min_constant: float = 0.75) -> DataFrame:
    """``docs`` with the recurring lines taken out of ``text``; all rows and other columns stay as they are."""
    lost = stored(recurring_lines(docs, min_documents, min_constant), "lost-lines")
    # Rows that repeat an id may differ in their text, so a text is named by both.
    texts = docs.select("doc_id", "text").join(lost.select("doc_id").distinct(), "doc_id", "left_semi").distinct()
    hashes = F.transform(_lines(F.col("text")), lambda line: F.xxhash64(line))
    places = texts.select("doc_id", F.xxhash64("text").alias("content"), F.posexplode(hashes).alias("place", "line")).join(lost, ["doc_id", "line"])
    names = {c: free_name(docs, c) for c in ("document", "content", "places", "raw")}
    places = places.groupBy(F.col("doc_id").alias(names["document"]), F.col("content").alias(names["content"])).agg(
        F.sort_array(F.collect_list("place")).alias(names["places"])
    )
    same = (F.col("doc_id") == F.col(names["document"])) & (F.xxhash64("text") == F.col(names["content"]))
    joined = docs.join(places, same, "left").select("*", _once(F.split("text", "\n")).alias(names["raw"]))
    raw, gone = F.col(names["raw"]), F.col(names["places"])

    def between(k: Column) -> Column:
        """The lines between two that go."""
        start = F.coalesce(F.get(gone, k - 1) + 1, F.lit(0))
        return F.slice(raw, start + 1, F.coalesce(F.get(gone, k), F.size(raw)) - start)

    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), between)), "\n")
    return joined.withColumn("text", F.when(gone.isNull(), F.col("text")).otherwise(kept)).drop(*names.values())
