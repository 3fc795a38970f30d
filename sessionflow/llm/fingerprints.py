"""I-Match fingerprints: documents with the same mid-frequency words get the same hashes.

The lexicon holds the terms that stand in neither too few nor too many
documents.  It is dealt at random into `SUBSETS` subsets, of which long texts
use a thinner part.  A text's terms in a subset are sorted and hashed
together, so an edit changes only the hashes of the subsets it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.words import SPACE

#: Random lexicon subsets, each hashed at two densities; a power of two.
SUBSETS = 16
#: Distinct terms of a text that use the lexicon whole; at each doubling, half of it.
WHOLE_TERMS = 32
#: Under this number every text finds itself in the lexicon, so that one without terms stays in the result.
ITSELF = 0


def _terms(text: Column) -> Column:
    """Distinct terms of a text as hashes: what stands between white space, in lower case."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE + "+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def build_lexicon(docs: DataFrame, rarest: float = 0.001, commonest: float = 0.1) -> DataFrame:
    """Terms whose share of all documents lies in the band, as one column of hashes.

    A document holds its number of distinct terms at most, so the band holds
    no more than their mean number over `rarest`, for a corpus of any size.
    """
    # outer, as Spark derives a filter from a plain explode that splits each text twice
    terms = docs.select(_terms(F.col("text")).alias("terms")).select(F.explode_outer("terms").alias("term"))
    rows = docs.count()
    counts = terms.filter("term is not null").groupBy("term").count()
    return counts.filter(F.col("count").between(rarest * rows, max(1, commonest * rows))).select("term")


def fingerprint(texts: DataFrame, columns: list[str], lexicon: DataFrame) -> DataFrame:
    """`texts` with each text column in `columns` replaced by its fingerprint.

    A fingerprint is the density used, then one hash per subset at this and
    at half of this density, 0 where the text has no term.  A text without
    terms in the lexicon has one hash of all its terms instead.  NULL counts
    as empty text.  Equal texts have equal fingerprints; repeated rows stay.
    """
    keys = [c for c in texts.columns if c not in columns]
    used = [_terms(F.col(c)).alias(c) for c in columns]
    each = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("terms")) for c in columns])
    rows = texts.select(*keys, *used).select(F.struct(*keys).alias("row"), F.explode_outer(each).alias("of"))
    density = F.greatest(F.lit(0), F.floor(F.log2(F.size("of.terms") / WHOLE_TERMS))).cast("int")
    rows = rows.select("row", "of.column", F.coalesce(density, F.lit(0)).alias("thin"), "of.terms").select(
        "row",
        "column",
        "thin",
        F.xxhash64(F.array_sort("terms")).alias("every"),
        F.expr(f"filter(terms, t -> t & (({SUBSETS} << thin) - 1) < {SUBSETS})").alias("terms"),
    )
    itself = F.array(F.lit(ITSELF).cast("long"))
    rows = rows.select("row", "column", "thin", "every", F.explode_outer(F.concat(itself, "terms")).alias("of_text"))
    known = lexicon.unionAll(texts.sparkSession.range(1).select(F.lit(ITSELF).cast("long")))
    found = (
        rows.join(F.broadcast(known), F.col("of_text") == F.col("term"))  # bounded by the band
        .groupBy("row", "column", "thin", "every")
        .agg(F.count_if(F.col("term") == ITSELF).alias("rows"), F.array_sort(F.collect_set("term")).alias("terms"))
    )
    hashes = F.expr(f"""
        transform(sequence(0, {2 * SUBSETS - 1}), i -> filter(terms, t -> t <> {ITSELF}
            and t & {SUBSETS - 1} = i % {SUBSETS}
            and (i < {SUBSETS} or t & ({SUBSETS} << thin) = 0)))
    """)
    short = lambda h: F.lpad(F.lower(F.hex(h.bitwiseAND((1 << 32) - 1))), 8, "0")
    slots = F.transform(hashes, lambda t: F.when(F.size(t) == 0, "0").otherwise(short(F.xxhash64(t))))
    whole = F.concat(F.lit("all:"), F.lower(F.hex("every")))
    text = F.when(F.size("terms") <= 1, whole).otherwise(F.concat("thin", F.lit(":"), F.array_join(slots, ",")))
    return (
        found.select("row", "column", "rows", text.alias("fingerprint"))
        .groupBy("row")
        .pivot("column", columns)
        .agg(F.first(F.struct("rows", "fingerprint")))
        .select("row.*", *[F.col(c)["fingerprint"].alias(c) for c in columns], F.col(columns[0])["rows"].alias("_rows"))
        .select("*", F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int"))))
        .drop("_rows", "col")
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets, at densities both have, where either text has terms."""
    parts = lambda f: F.split(F.split_part(f, F.lit(":"), F.lit(2)), ",")
    thin = lambda f: F.split_part(f, F.lit(":"), F.lit(1)).try_cast("int")
    half = lambda f, second: F.slice(parts(f), SUBSETS + 1 if second else 1, SUBSETS)
    compared = (
        F.when(thin(a) == thin(b), F.arrays_zip(parts(a).alias("a"), parts(b).alias("b")))
        .when(thin(a) == thin(b) + 1, F.arrays_zip(half(a, False).alias("a"), half(b, True).alias("b")))
        .when(thin(b) == thin(a) + 1, F.arrays_zip(half(a, True).alias("a"), half(b, False).alias("b")))
    )
    used = F.filter(compared, lambda p: (p["a"] != "0") | (p["b"] != "0"))
    equal = F.size(F.filter(used, lambda p: p["a"] == p["b"]))
    return F.when(a == b, 1.0).when(F.size(used) > 0, equal / F.size(used)).otherwise(0.0)
