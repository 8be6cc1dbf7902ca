"""Licences found by the digest of their whole text.

Texts that say the same are brought to one form: lower case, words only,
without copyright lines, with one spelling for each word. The digest of that
form is looked up among the digests of known licences. Whole documents are
looked up, and each of their lines, since a short notice fills a line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What follows "copyright" and "(c)" in the wording of licences. A line that starts so
# belongs to the text; any other names the holder.
WORDING = (r"holders?|owners?|ownership|notices?|laws?|lines?|disclaimers?|interests?|treaty|permission|"
           r"licenses?|statements?|patent|doctrines|resulting|including|and|or|on|are|if|also|like|more|"
           r"then|those|the\s+(software|library|program)|(c\W+)?(year\W+(your\W+)?name|19(xx|yy)\W+name|__+)")
COPYRIGHT_LINE = (rf"(?im)^[^\w\n\r\x85\u2028\u2029]*(copyright\b(?!\W+({WORDING})\b)|"
                  rf"\(c\)(?!\W+({WORDING}|you|under|representations|the\s+licenses)\b)|©|"
                  r"all rights reserved(?!\W+contributor)).*$")
# Spellings that mean the same in a licence, as they stand after lower-casing.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "merchantibility": "merchantability",
    "non infringement": "noninfringement",
    "copyright owner": "copyright holder",
    "v2": "version 2",
    "v3": "version 3",
    "http": "https",
}


def canonical(text: Column) -> Column:
    """The form of a text that its digest is taken of."""
    lines = F.when(F.lower(text).rlike(r"copyright|\(c\)|©|all rights"),
                   F.regexp_replace(text, COPYRIGHT_LINE, "")).otherwise(text)
    words = F.concat(F.lit(" "), F.btrim(F.regexp_replace(F.lower(lines), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    words = F.replace(words, F.lit(" all rights reserved "), F.lit(" "))
    return F.btrim(reduce(lambda so_far, pair: F.replace(
        so_far, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")), SPELLINGS.items(), words))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Look up every document among ``known`` licences (``license, text``).

    Returns ``doc_id, text_license`` (that of the document as a whole, or NULL)
    and ``line_licenses`` (those of its lines, sorted), one row per document
    id. NULL and empty texts have none. A text known under several names
    counts as the first of them.
    """
    digests = (known.select(digest(F.col("text")).alias("digest"), "license")
               .groupBy("digest").agg(F.min("license").alias("license")))
    text = F.col("text").cast("string")
    parts = docs.where(text.isNotNull()).select("doc_id", F.posexplode(
        F.concat(F.array(text), F.split(text, "\n"))).alias("part", "text"))
    found = parts.select("doc_id", "part", digest(F.col("text")).alias("digest")).join(
        digests, "digest")
    empty = F.array().cast("array<string>")
    rows = docs.select("doc_id", F.lit(None).cast("string").alias("whole"),
                       F.lit(None).cast("string").alias("line"))
    whole = F.col("part") == 0
    return rows.union(found.select("doc_id", F.when(whole, F.col("license")),
                                   F.when(~whole, F.col("license")))).groupBy("doc_id").agg(
        F.min("whole").alias("text_license"),
        F.coalesce(F.sort_array(F.collect_set("line")), empty).alias("line_licenses"))
