"""Removal of lines that many documents share, such as menus and licence notices, in built-in functions only."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    left,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from barloom.llm.documents import left_join_as_struct, document_keys, unique_column_name
from barloom.operators.joins import lookup_join
from barloom.sources.scratch import staged

_WHITE_SPACE = " \t\n\v\f\r"


def drop_duplicate_lines(
    docs: DataFrame,
    min_docs: int = 2,
    min_chars: int = 10,
    keep_first: bool = True,
    counts: bool = True,
) -> DataFrame:
    """Rewrite ``text`` without its shared lines, and with ``counts`` add ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without the ASCII white space at their ends and with A-Z in lower case. A line
    is shared if it then has ``min_chars`` code points and occurs under ``min_docs`` different ids. With
    ``keep_first`` the smallest of these ids keeps all its occurrences. A null or empty text is one
    empty line, and a document that loses every line stays, with an empty text.

    Only hashes and positions are shuffled to find the shared lines. Counts are summed on the map
    side, and the way back to a line's occurrences is a counted broadcast or a salted join.
    """
    lines = staged(_hash_lines(docs, min_chars))
    holders = lines.groupBy("hash").agg(
        count_distinct("doc").alias("n_docs"), F.min("doc").alias("first_doc")
    )
    shared = staged(holders.where(col("n_docs") >= min_docs).drop("n_docs"))
    dropped = (
        lookup_join(lines, shared, ["hash"], salt_by="doc, position")
        .where("doc <> first_doc" if keep_first else "first_doc IS NOT NULL")
        .groupBy("doc", "variant")
        .agg(collect_set("position").alias("positions"))
    )
    joined, fact = left_join_as_struct(docs, dropped, document_keys())
    return _reassemble(
        joined, coalesce(fact["positions"], array().cast("array<int>")), counts
    ).drop(fact)


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """The ``position`` and 128-bit ``hash`` of every line that is long enough to count."""
    line = col("line")
    # lower() is much faster than translate(), but would also change letters outside ASCII.
    folded = when(length(line) == octet_length(line), lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )
    return (
        docs.select("doc_id", "text")
        .withColumns(document_keys())
        .select("doc", "variant", posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", btrim(line, lit(_WHITE_SPACE)))
        .where(length(left(line, lit(min_chars))) == min_chars)
        .select("doc", "variant", "position", unhex(md5(folded)).alias("hash"))
    )


def _reassemble(docs: DataFrame, dropped: Column, counts: bool) -> DataFrame:
    name = unique_column_name(docs, "lines")
    lines = col(name)
    kept = array_except(sequence(lit(0), size(lines) - 1), dropped)
    results = {
        "text": array_join(transform(kept, lambda position: lines[position]), "\n")
    }
    if counts:
        results |= {
            "n_lines": size(lines).cast("long"),
            "n_dropped": size(dropped).cast("long"),
        }
    return docs.withColumn(name, _split_lines()).withColumns(results).drop(name)
