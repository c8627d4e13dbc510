"""Exact deduplication by chunk recipes, in DataFrame functions only.

A text is cut where its content says so, and each distinct chunk gets an identifier that no other
chunk has. The text's recipe is the list of those identifiers, so two texts are equal exactly if
their recipes are. Only recipes are grouped and joined, at about a hundredth of the texts' size.

An identifier is the chunk's digest once the bytes of all chunks with that digest have been found
equal. Only chunks whose digest recurs travel for that, each once per partition at most. Different
chunks with one digest are numbered instead, so no result rests on a hash being free of collisions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.errors import PlanError
from tablegraph.llm.bloom import split_by_bloom_filter
from tablegraph.llm.columns import AliasedTable, ColumnOrName, column
from tablegraph.operators.joins import lookup_join
from tablegraph.operators.ordering import with_global_row_number
from tablegraph.scratch import materialize, save

# A phrase ends with a line or a sentence, or else after 256 bytes.
_PHRASE_PATTERN = r"[^\n.!?]{0,256}+[\n.!?]?"

# One phrase in so many ends a chunk, by its hash. A run without any is cut at the maximum.
_MEAN_PHRASES = 16
_MAX_PHRASES = 64

# The encoding with a character for each byte, in which text that is not UTF-8 stays exact too.
_BYTE_CHARSET = "ISO-8859-1"


def content_chunks(text: ColumnOrName) -> Column:
    """The text's bytes as an array of chunks. An edit changes only the chunks around it."""
    return F.transform(
        _split_into_chunks(_to_bytes(text)),
        lambda chunk: F.encode(chunk, _BYTE_CHARSET),
    )


def build_chunk_recipes(
    docs: DataFrame,
    *,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
    digest_bits: int = 63,
) -> DataFrame:
    """Each row's ``doc_id``, ``text_sha256`` and ``recipe``, and a ``row_no`` of its own.

    ``digest_bits`` changes only how many chunks have to be numbered, never which recipes are equal.
    """
    if not 1 <= digest_bits <= 63:
        raise PlanError("a chunk's digest must have from 1 to 63 bits")

    def digest(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - digest_bits)

    chunked = docs.select(
        column(doc_id).alias("doc_id"), _to_bytes(text).alias("bytes")
    ).select(
        F.struct("doc_id", F.sha2("bytes", 256).alias("text_sha256")).alias("document"),
        _split_into_chunks(F.col("bytes")).alias("chunks"),
    )
    recipes = materialize(
        chunked.select(
            "document",
            F.transform("chunks", digest).alias("recipe"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    # An outer explode adds no filter of its own, which would cut every text a second time.
    chunks = chunked.select(
        "document", F.posexplode_outer("chunks").alias("place", "chunk")
    )
    chunks = chunks.withColumn("digest", digest(F.col("chunk")))

    recurring = save(
        _find_duplicate_digests(recipes.select(F.explode("recipe").alias("digest")))
    )
    suspects, _ = split_by_bloom_filter(
        chunks.select("digest", "chunk"), recurring.rows, recurring.count
    )
    ambiguous = save(_find_duplicate_digests(suspects.distinct()))
    recurring.discard()
    if ambiguous.count:
        recipes = _resolve_digest_collisions(
            recipes, _filter_chunks_by_digest(chunks, ambiguous.rows, ambiguous.count)
        )
    return recipes.select("document.*", "recipe", "row_no")


def find_exact_duplicates(
    docs: DataFrame,
    *,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
    digest_bits: int = 63,
) -> DataFrame:
    """For each row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``recipe``.

    Texts of any length are equal if all their bytes are; pass an expression as ``text`` to
    normalise them first. A null text is empty. Of equal texts the row with the largest id is kept,
    and a null id is the smallest. Repeated rows each count, and exactly one row of a group is kept
    even if ids tie. An empty table gives no rows, and other columns are not read.
    """
    recipes = build_chunk_recipes(
        docs, doc_id=doc_id, text=text, digest_bits=digest_bits
    )
    own = F.struct("doc_id", "row_no")
    groups = recipes.groupBy("recipe").agg(
        F.max(own).alias("keeper"), F.count("*").alias("size")
    )
    keeper = F.coalesce("keeper", own)
    return lookup_join(
        recipes, materialize(groups.filter("size > 1")), "recipe", "left"
    ).select(
        "doc_id",
        keeper["doc_id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (keeper["row_no"] == F.col("row_no")).alias("kept"),
        "text_sha256",
        "recipe",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, doc_id: ColumnOrName = "doc_id", text: ColumnOrName = "text"
) -> DataFrame:
    """The whole rows that :func:`find_exact_duplicates` keeps. Few others are ever shuffled."""
    carried = AliasedTable(
        docs, doc_id=doc_id, text_sha256=F.sha2(_to_bytes(text), 256)
    )
    document = F.struct("doc_id", "text_sha256").alias("document")
    copied = save(
        find_exact_duplicates(docs, doc_id=doc_id, text=text).filter("group_size > 1")
    )
    rows = carried.rows.select(*carried.columns, document)
    suspects, single = split_by_bloom_filter(
        rows, copied.rows.select(document), copied.count
    )
    verdicts = materialize(
        copied.rows.groupBy(document).agg(F.bool_or("kept").alias("kept"))
    )
    judged = lookup_join(
        suspects, verdicts, "document", "left", like=copied.rows.select(document)
    )
    kept = judged.filter("kept IS NOT FALSE").drop("kept").dropDuplicates(["document"])
    return carried.restore(single.unionByName(kept))


def _to_bytes(text: ColumnOrName) -> Column:
    return F.coalesce(column(text).cast("string"), F.lit("")).cast("binary")


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def _split_into_chunks(data: Column) -> Column:
    def of_phrases(phrases: Column) -> Column:
        def ends_chunk(count: Column) -> Column:
            chosen = F.xxhash64(phrases[count - 1]) % _MEAN_PHRASES == 0
            return chosen | (count == F.size(phrases))

        def between(start: Column, stop: Column) -> Column:
            def chunk_from(first: Column) -> Column:
                count = F.least(stop - first, F.lit(_MAX_PHRASES))
                return F.array_join(F.slice(phrases, first + 1, count), "")

            return F.transform(
                F.sequence(start, stop - 1, F.lit(_MAX_PHRASES)), chunk_from
            )

        def of_cuts(cuts: Column) -> Column:
            return F.flatten(
                F.transform(
                    cuts,
                    lambda cut, n: between(F.nvl(F.get(cuts, n - 1), F.lit(0)), cut),
                )
            )

        return _evaluate_once(
            F.filter(F.sequence(F.lit(1), F.size(phrases)), ends_chunk), of_cuts
        )

    return _evaluate_once(
        F.regexp_extract_all(F.decode(data, _BYTE_CHARSET), F.lit(_PHRASE_PATTERN), 0),
        of_phrases,
    )


def _find_duplicate_digests(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").count().filter("count > 1").select("digest")


def _filter_chunks_by_digest(
    chunks: DataFrame, digests: DataFrame, n_digests: int
) -> DataFrame:
    suspects = materialize(split_by_bloom_filter(chunks, digests, n_digests)[0])
    return materialize(lookup_join(suspects, digests, "digest", "left_semi").distinct())


def _resolve_digest_collisions(recipes: DataFrame, clashing: DataFrame) -> DataFrame:
    """The recipes with a negative number, which no digest is, for each of the clashing chunks."""
    numbers = with_global_row_number(
        clashing.select("chunk").distinct(), ["chunk"], "number", start=1
    )
    entry = F.struct("place", -F.col("number"))
    patches = (
        lookup_join(clashing, materialize(numbers), "chunk")
        .groupBy("document")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("patch"))
    )
    patched = F.transform(
        "recipe", lambda old, n: F.nvl(F.try_element_at("patch", n), old)
    )
    rows = lookup_join(recipes, materialize(patches), "document", "left")
    return materialize(rows.select("document", patched.alias("recipe"), "row_no"))
