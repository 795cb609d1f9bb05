"""Detect benchmark contamination in training text, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma,
Tromp and Li, "PatternHunter", 2002). Documents and benchmark items are joined on their seeds, and
the text around each hit is then verified word by word. Only native Spark expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    bit_or,
    broadcast,
    col,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from wavetally.llm.documents import MAX_BROADCAST_ROWS, broadcast_if_small, row_key
from wavetally.workspace import materialize

# At least one mask matches, regardless of where the allowed substitutions fall in a window.
SEED_MASKS = ("111111", "1111011", "111010101")
WINDOW_WORDS = 16

# A window allows one substitution for each of these length thresholds that it meets.
MISMATCH_LENGTH_THRESHOLDS = (10, 13, 16)

_MAX_MASK_LENGTH = max(map(len, SEED_MASKS))
_CHUNK_WORDS = 256
_BLOOM_WORDS = 1 << 21


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Find passages shared between documents and benchmark items (`item_id`, `text`).

    Words are case-insensitive runs of letters and digits. A document overlaps an item if it
    matches 13 of 16 consecutive item words at the same relative positions. A shorter item is a
    single window, allowing two substitutions at 13-15 words, one at 10-12, and none below that.
    Items under six words are too short to indicate contamination and never match, nor do null or
    empty texts.

    Returns one row per alignment: `doc_id`, `item_id`, the zero-based start positions `doc_word`
    and `item_word`, the passage length `words`, and the match count `equal_words`. Duplicate rows
    in either input count once, and null IDs are preserved.
    """
    overlaps_df = _compute_overlaps(docs_df, benchmark_df, max_broadcast_rows)
    return overlaps_df.select(
        "key.doc_id", "item_id", "doc_word", "item_word", "words", "equal_words"
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Drop rows whose own text is matched by `find_overlaps`, leaving other rows unchanged."""
    keys_df = (
        _compute_overlaps(docs_df, benchmark_df, max_broadcast_rows)
        .select("key")
        .distinct()
    )
    contaminated_df = broadcast_if_small(
        materialize(keys_df, "contaminated"), max_broadcast_rows
    )
    return docs_df.join(contaminated_df, row_key() == contaminated_df["key"], "anti")


def _compute_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, max_broadcast_rows: int
) -> DataFrame:
    texts_df = docs_df.select(row_key().alias("key"), "text")
    distinct_items_df = benchmark_df.select("item_id", "text").distinct()
    item_key = xxhash64("item_id", "text").alias("item")
    items_df = materialize(
        distinct_items_df.select(item_key, "item_id", _hash_words()), "items"
    )
    hits_df = materialize(
        _find_seed_hits(texts_df, items_df, max_broadcast_rows), "seed-hits"
    )
    # Only documents with a seed hit are tokenized a second time.
    candidates_df = texts_df.join(
        broadcast_if_small(hits_df.select("key"), max_broadcast_rows), "key", "semi"
    )
    doc_words_df = candidates_df.dropDuplicates(["key"]).select(
        "key", _hash_words().alias("in_doc")
    )
    alignments_df = hits_df.join(
        items_df.withColumnRenamed("hashes", "in_item"), "item"
    ).join(doc_words_df, "key")
    return _verify_alignments(alignments_df)


def _hash_words() -> Column:
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return transform(words, lambda word: xxhash64(word)).alias("hashes")


def _extract_seeds(df: DataFrame, key_col: str) -> DataFrame:
    """Compute the `seed` for each mask at each position (`place`) in the `hashes` arrays.

    Texts are first split into overlapping chunks to keep the exploded rows small. Outer explodes
    stop the optimizer from inferring a non-empty filter that would tokenize each text again.
    """
    chunk_starts = sequence(lit(0), array_size("hashes"), lit(_CHUNK_WORDS))
    chunks = transform(
        chunk_starts,
        lambda start: F.slice("hashes", start + 1, _CHUNK_WORDS + _MAX_MASK_LENGTH - 1),
    )
    offsets = sequence(lit(0), least(array_size("piece"), lit(_CHUNK_WORDS - 1)))

    def build_seed(mask_index: int, mask: str) -> Column:
        word_hashes = [
            get("piece", col("step") + pos)
            for pos, bit in enumerate(mask)
            if bit == "1"
        ]
        in_bounds = col("step") + len(mask) <= array_size("piece")
        return when(in_bounds, xxhash64(lit(mask_index), *word_hashes))

    return (
        df.select(key_col, posexplode_outer(chunks).alias("piece_no", "piece"))
        .select(
            "*", explode_outer(when(col("piece").isNotNull(), offsets)).alias("step")
        )
        .select(
            key_col,
            (col("piece_no") * _CHUNK_WORDS + col("step")).alias("place"),
            explode(
                array(*(build_seed(*mask) for mask in enumerate(SEED_MASKS)))
            ).alias("seed"),
        )
        .filter(col("seed").isNotNull())
    )


def _find_seed_hits(
    texts_df: DataFrame, items_df: DataFrame, max_broadcast_rows: int
) -> DataFrame:
    """Return the first and last item positions with a seed hit per document, item and `shift`."""
    item_seeds_df = materialize(
        _extract_seeds(items_df, "item").withColumnRenamed("place", "item_place"),
        "seeds",
    )
    doc_seeds_df = _extract_seeds(texts_df.select("key", _hash_words()), "key")
    if item_seeds_df.count() <= max_broadcast_rows:
        hits_df = doc_seeds_df.join(broadcast(item_seeds_df), "seed")
    else:
        hits_df = _apply_bloom_filter(doc_seeds_df, item_seeds_df).join(
            item_seeds_df, "seed"
        )
    shift = (col("place") - col("item_place")).alias("shift")
    return hits_df.groupBy("key", "item", shift).agg(
        F.min("item_place").alias("first_hit"), F.max("item_place").alias("last_hit")
    )


def _apply_bloom_filter(doc_seeds_df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Use a fixed-size Bloom filter to drop most seeds absent from `wanted` before the shuffle."""
    bucket = pmod(shiftright("seed", 32), lit(_BLOOM_WORDS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(seed >> {offset} & 63))" for offset in (0, 6, 12)
        )
    )
    bloom_df = wanted.groupBy(bucket.alias("cell")).agg(bit_or(bitmask).alias("bits"))
    might_contain = (bucket == col("cell")) & (
        bitmask.bitwiseAND(col("bits")) == bitmask
    )
    return doc_seeds_df.join(broadcast(bloom_df), might_contain, "semi")


def _verify_alignments(alignments_df: DataFrame) -> DataFrame:
    """Keep alignments that have a window with enough matching words, and compute their spans."""
    item_length = array_size("in_item")
    window_size = least(item_length, lit(WINDOW_WORDS))
    min_matches = window_size - sum(
        (window_size >= length).cast("int") for length in MISMATCH_LENGTH_THRESHOLDS
    )
    candidate_positions = sequence(
        greatest(col("first_hit") - WINDOW_WORDS, lit(0)),
        least(col("last_hit") + WINDOW_WORDS, item_length - 1),
    )
    match_positions = F.filter(
        candidate_positions,
        lambda pos: get("in_item", pos) == get("in_doc", pos + col("shift")),
    )
    window_starts = transform(
        "equal",
        lambda pos, idx: when(
            get("equal", idx + min_matches - 1) - pos < window_size, idx
        ),
    )
    match_bounds = struct(
        array_min(window_starts).alias("first"),
        (array_max(window_starts) + min_matches - 1).alias("last"),
    )
    # Use a generator (`inline`) so the filter below does not recompute `equal` for each element.
    spans_df = alignments_df.withColumn("equal", match_positions).select(
        "*", inline(array(match_bounds))
    )
    start = get("equal", col("first"))
    end = get("equal", col("last"))
    return spans_df.filter(col("first").isNotNull()).select(
        "key",
        "item_id",
        (start + col("shift")).alias("doc_word"),
        start.alias("item_word"),
        (end - start + 1).alias("words"),
        (col("last") - col("first") + 1).alias("equal_words"),
    )
