"""Benchmark contamination detection with SimHash, using only DataFrame operations.

An item's anchors are its rarest shingles, chosen so that the remaining shingles cannot reach the
similarity threshold (prefix filtering). Every sufficiently similar passage therefore contains an
anchor, even if truncated or edited. Documents are fingerprinted in sliding windows whose size and
hop guarantee that every occurrence of an anchor shares a window with the indexed anchor.

Anchor fingerprints are indexed as three 21-bit blocks. Two fingerprints within the Hamming radius
differ by at most a third of it in some block, and the index contains every block value within that
distance, so no such pair is missed. Passages around each pair are then verified against the item.
"""

import math
from collections.abc import Sequence
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    bit_count,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    greatest,
    inline_outer,
    lag,
    lit,
    log1p,
    lower,
    max_by,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from featureloom.functions import ColumnOrName, as_column, collection_literal
from featureloom.llm.steps import (
    broadcast_if_small,
    document_join_condition,
    stored,
    document_version,
)

# A window spans four hops. We use the largest hop for which a shingle always contains a full window.
HOPS = (1, 2, 3, 6, 12, 24)
MAX_INDEX_BYTES = 512 << 20

_BLOCKS, _BLOCK_BITS = 3, 21
_DOCUMENT = ["doc_id", "version"]


def extract_words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase alphanumeric words. Null yields an empty array."""
    tokens = split(lower(coalesce(as_column(text), lit(""))), r"\P{javaLetterOrDigit}")
    return array_remove(tokens, "")


def window_fingerprints(rows: DataFrame, hops: Sequence[int]) -> DataFrame:
    """Explode `words` into one row per window, with its `hop`, `start` and SimHash `fingerprint`.

    A fingerprint bit is set if most of the window's word hashes have it set. The counters are
    bit-sliced: plane p holds bit p of all 63 counters, so a few bitwise operations add them all.
    Only the per-hop counts use array functions, which Spark interprets. The four hops of a window
    are summed in generated code, which reads those arrays in place. Long texts require
    whole-stage code generation (Spark's default); without it, each window would copy the arrays.
    """
    key_columns = [name for name in rows.columns if name != "words"]
    planes = range(max(hops).bit_length())

    def build_hop_struct(hop: int) -> Column:
        padded = [
            *map(col, _hop_plane_names(hop)),
            *[collection_literal([], "array<long>")] * len(planes),
        ]
        return struct(
            lit(hop).alias("hop"), *[padded[p].alias(f"plane_{p}") for p in planes]
        )

    # Outer generators prevent Catalyst from inferring a size filter that would recompute the arrays.
    windows = (
        _with_hop_counts(rows, hops)
        .select(*key_columns, inline_outer(array(*map(build_hop_struct, hops))))
        .select("*", posexplode_outer("plane_0").alias("place", "lowest"))
        .filter("get(plane_0, place + 3) IS NOT NULL")
    )

    def add_columns(prefix: str, plane_exprs: Sequence[str]) -> list[str]:
        nonlocal windows
        columns = {f"{prefix}_{p}": expr(plane) for p, plane in enumerate(plane_exprs)}
        windows = windows.withColumns(columns)
        return list(columns)

    quarters = [
        add_columns(
            f"quarter_{n}",
            [f"coalesce(get(plane_{p}, place + {n}), 0L)" for p in planes],
        )
        for n in range(4)
    ]
    halves = add_columns("front", _add_bit_planes(*quarters[:2])), add_columns(
        "back", _add_bit_planes(*quarters[2:])
    )
    count = add_columns("count", _add_bit_planes(*halves))
    # A count exceeds half the window size if adding the complement of that half sets the carry bit.
    complement = add_columns(
        "complement", [f"getbit(2 * hop, {p}) - 1L" for p in range(len(count))]
    )
    majority = (
        f"{_add_bit_planes(count, complement)[-1]} & {2 ** (_BLOCKS * _BLOCK_BITS) - 1}"
    )
    # The generator blocks predicate pushdown on the fingerprint, which would inline every sum.
    fingerprint = f"explode_outer(array({majority})) AS fingerprint"
    return windows.selectExpr(*key_columns, "hop", "place * hop AS start", fingerprint)


def _add_bit_planes(
    left: Sequence[str], right: Sequence[str], carry: str | None = None
) -> list[str]:
    """Return SQL expressions for the sum of two bit-sliced counts, least significant plane first."""
    planes = []
    for a, b in zip(left, right, strict=True):
        planes.append(f"({a} ^ {b} ^ {carry})" if carry else f"({a} ^ {b})")
        carry = f"(({a} & {b}) | (({a} | {b}) & {carry}))" if carry else f"({a} & {b})"
    return [*planes, carry]


def _hop_plane_names(hop: int) -> list[str]:
    return [f"hop_{hop}_{plane}" for plane in range(hop.bit_length())]


def _with_hop_counts(rows: DataFrame, hops: Sequence[int]) -> DataFrame:
    """Add the `_hop_plane_names` columns: arrays of per-hop counts, null for an incomplete hop.

    A hop consists of one word, three words, or two shorter hops.
    """
    rows = rows.withColumn(
        *_hop_plane_names(1), transform("words", lambda word: xxhash64(word))
    )
    required_hops = {
        hop >> n for hop in hops for n in range(hop.bit_length()) if hop % (1 << n) == 0
    }
    for hop in sorted(required_hops - {1}):
        n_parts = hop if hop % 2 else 2
        part_planes = _hop_plane_names(hop // n_parts)
        indices = ["i", *[f"i + {n}" for n in range(1, n_parts)]]
        first, second, *third = (
            [f"get({plane}, {idx})" for plane in part_planes] for idx in indices
        )
        starts = f"sequence(0, size({part_planes[0]}), {n_parts})"
        sums = zip(
            _hop_plane_names(hop), _add_bit_planes(first, second, *chain(*third))
        )
        rows = rows.withColumns(
            {name: expr(f"transform({starts}, i -> {plane})") for name, plane in sums}
        )
    return rows


def _block_keys() -> Column:
    """Explode `fingerprint` into one join key per block, packing `hop`, block index and block bits."""

    def build_key(block: int) -> Column:
        bits = shiftright("fingerprint", block * _BLOCK_BITS).bitwiseAND(
            2**_BLOCK_BITS - 1
        )
        return shiftleft((col("hop") * _BLOCKS + block).cast("long"), 32).bitwiseOR(
            bits
        )

    return explode_outer(array(*map(build_key, range(_BLOCKS))))


def match_fingerprints(
    windows: DataFrame, item_windows: DataFrame, radius: int
) -> DataFrame:
    """Join windows to the item windows with the same `hop` that are within the Hamming radius.

    Adds `item` and `item_start`. A pair is returned once for each matching block.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_flips)
    ]
    index = (
        item_windows.withColumn("key", _block_keys())
        .withColumn("flip", explode(collection_literal(flip_masks, "array<long>")))
        .select(
            col("key").bitwiseXOR(col("flip")).alias("key"),
            "item",
            col("start").alias("item_start"),
            col("fingerprint").alias("item_fingerprint"),
        )
    )
    index = broadcast_if_small(stored(index, "hamming-index"), MAX_INDEX_BYTES)
    distance = bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint")))
    return (
        windows.withColumn("key", _block_keys())
        .join(index, "key")
        .filter(distance <= radius)
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    radius: int = 5,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return the best match per document and item: doc_id, version, item_id, start, similarity.

    `start` is a zero-based word offset. `similarity` is the fraction of the item's shingles in the
    match, weighted by IDF over the benchmark so that wording common to many items counts less.
    A match spans the item's length, plus an eighth and one word at each end to allow insertions.
    No match that reaches `min_similarity` is missed; `radius` only affects how many candidates
    are verified. Case, punctuation and whitespace are ignored.

    Null and empty texts never match, nor do items shorter than a shingle or four words. Rows with
    the same id and text are deduplicated, and null ids are treated like any other id. If either
    input is empty, the result is empty. Other columns are not read.
    """
    items = benchmark.select("item_id", extract_words("text").alias("words")).distinct()
    n_words = size("words")
    items = items.filter(n_words >= max(shingle_words, 4)).withColumns(
        {
            "item": xxhash64("item_id", "words"),
            "span": n_words + 2 * (shiftright(n_words, 3) + 1),
        }
    )
    items = stored(items, "items")
    weights = _shingle_weights(items, shingle_words)
    total_weights = weights.groupBy("item").agg(F.sum("weight").alias("total"))
    sizes = items.select("item", "item_id", "span").join(total_weights, "item")
    sizes = broadcast_if_small(stored(sizes, "item-sizes"))

    texts = documents.select(
        "doc_id", document_version(documents).alias("version"), "text"
    )
    tokenized = texts.select(*_DOCUMENT, extract_words("text").alias("words"))
    anchor_hits = _match_anchors(
        tokenized, _select_anchors(weights, min_similarity), shingle_words, radius
    )
    candidates = anchor_hits.join(sizes, "item")
    # A passage containing a word lies within that word's `span`-sized bucket and the two adjacent ones.
    region = struct(
        "item", expr("greatest(start - start % span - span, 0) AS first"), "span"
    )
    candidates = candidates.groupBy(*_DOCUMENT).agg(collect_set(region).alias("places"))
    candidates = stored(candidates, "candidates")

    candidate_docs = texts.join(
        broadcast_if_small(candidates), document_join_condition(texts, candidates)
    )
    candidate_docs = candidate_docs.select(
        candidates["*"], extract_words("text").alias("words")
    )
    best_start = max_by("start", struct("similarity", -col("start")))
    matches = (
        _score_candidates(candidate_docs, weights, sizes, shingle_words)
        .filter(col("similarity") >= min_similarity)
        .groupBy(*_DOCUMENT, "item_id")
        .agg(best_start.alias("start"), F.max("similarity").alias("similarity"))
    )
    return stored(matches, "contamination")


def _shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct `shingle` per `item`, with its scaled IDF as a positive integer `weight`."""
    shingle_col = explode(array_distinct(_shingles("words", shingle_words)))
    shingles = stored(
        items.select("item", shingle_col.alias("shingle")), "item-shingles"
    )
    idf = F.round(1000 * log1p(items.count() / F.count("*"))).cast("long")
    weights = shingles.join(
        shingles.groupBy("shingle").agg(idf.alias("weight")), "shingle"
    )
    return stored(weights, "shingle-weights")


def _select_anchors(weights: DataFrame, min_similarity: float) -> DataFrame:
    """Return the `words` of each item's anchors. Weight ties go to longer, likely rarer shingles."""
    item_window = Window.partitionBy("item")
    running_window = item_window.orderBy("weight", F.length("shingle"), "shingle")
    cumulative_share = F.sum("weight").over(running_window) / F.sum("weight").over(
        item_window
    )
    anchors = weights.withColumn("share", cumulative_share).filter(
        col("share") >= min_similarity
    )
    return stored(
        anchors.select("item", split("shingle", " ").alias("words")), "anchors"
    )


def _match_anchors(
    texts: DataFrame, anchors: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return the `start` and matched `item` of each document window within `radius` of an anchor's."""
    # Repeat each word if shingles are shorter than the minimum window size.
    repeats = math.ceil(4 / shingle_words)
    if repeats > 1:
        repeated = flatten(transform("words", lambda word: array_repeat(word, repeats)))
        texts, anchors = (df.withColumn("words", repeated) for df in (texts, anchors))
    hop = max(hop for hop in HOPS if 5 * hop <= repeats * shingle_words + 1)
    shifted = anchors.withColumn("shift", explode(sequence(lit(0), lit(hop - 1))))
    shifted = shifted.select(
        "item", F.slice("words", col("shift") + 1, 4 * hop).alias("words")
    )
    matches = match_fingerprints(
        window_fingerprints(texts, [hop]), window_fingerprints(shifted, [hop]), radius
    )
    return matches.selectExpr(*_DOCUMENT, "item", f"int(start div {repeats}) AS start")


def _shingles(words_col: str, length: int) -> Column:
    starts = sequence(lit(1), greatest(size(words_col) - length + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words_col, start, length), " ")
    )


def _score_candidates(
    candidate_docs: DataFrame, weights: DataFrame, sizes: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the exact `similarity` of the passage starting at each matching shingle in `places`."""
    # Join only the words in each candidate region rather than the whole document.
    region_words = F.slice("words", col("first") + 1, 3 * col("span")).alias("around")
    shingle_cols = posexplode_outer(_shingles("around", shingle_words)).alias(
        "at", "shingle"
    )
    pair_keys = [*_DOCUMENT, "item"]
    position = col("at")
    hits = (
        candidate_docs.select(*_DOCUMENT, "words", inline_outer("places"))
        .select(*pair_keys, "first", region_words)
        .select(*pair_keys, "first", shingle_cols)
        .join(broadcast_if_small(weights, MAX_INDEX_BYTES), ["item", "shingle"])
        .select(*pair_keys, "shingle", "weight", (col("first") + position).alias("at"))
        .distinct()
        .join(sizes, "item")
    )

    # Sweep line: a hit counts for the passages where it is its shingle's first occurrence. Add its
    # weight at the first such start and subtract it after the last, so one running sum scores all.
    prev_position = lag(position).over(
        Window.partitionBy(*pair_keys, "shingle").orderBy(position)
    )
    earliest_start = greatest(prev_position + 1, position + shingle_words - col("span"))
    deltas = hits.withColumn("since", earliest_start).selectExpr(
        *pair_keys,
        "item_id",
        "total",
        "stack(2, since, weight, at, -weight) AS (start, change)",
    )
    running_window = Window.partitionBy(*pair_keys).orderBy("start", desc("change"))
    matched_weight = F.sum("change").over(running_window) - col("change")
    return deltas.withColumn("similarity", matched_weight / col("total")).filter(
        col("change") < 0
    )


def flag_contamination(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the maximum `similarity` for every input row."""
    match_stats = matches.groupBy(*_DOCUMENT).agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    match_stats = stored(match_stats, "contaminated")
    keys = documents.select("doc_id", document_version(documents).alias("version"))
    join_condition = keys["doc_id"].eqNullSafe(match_stats["doc_id"]) & (
        keys["version"] == match_stats["version"]
    )
    return keys.join(broadcast_if_small(match_stats), join_condition, "left").select(
        keys["doc_id"],
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        zeroifnull("similarity").alias("similarity"),
    )


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the documents with no benchmark match, with all columns unchanged."""
    matched_keys = matches.select(*_DOCUMENT)
    return documents.join(
        broadcast_if_small(matched_keys),
        document_join_condition(documents, matched_keys),
        "left_anti",
    )
