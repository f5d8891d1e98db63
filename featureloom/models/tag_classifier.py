"""Multinomial naive Bayes tag classifier with its parameters stored in tables.

MLlib's `NaiveBayes` keeps a dense tag-by-term matrix in one process. This model stores only the
observed pairs, so it scales to any vocabulary size and number of tags.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    lit,
    log,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from featureloom.functions.numeric import rounded_desc
from featureloom.operators.ordering import with_running_totals, top_k
from featureloom.operators.sizing import (
    create_literal_df,
    get_partition_count,
    union_all,
)
from featureloom.operators.tags import SCORE_DECIMALS, join_tags, count_posts_per_tag
from featureloom.operators.terms import weigh_terms
from featureloom.workspace import materialize, write_table

# Approximate number of tags scored together. Larger models are scored one block at a time.
TAGS_PER_BLOCK = 20_000
# Size limits for the broadcast part (head) of a block: term count, and terms times tags.
MAX_HEAD_TERMS = 100_000
HEAD_CELLS = 8_000_000
# Size limits for the chunk of posts scored by one task: post count, and posts times tags.
MAX_CHUNK_POSTS = 10_000
CHUNK_CELLS = 8_000_000
# Number of scores in a chunk that are updated at a time.
STEP_CELLS = 65_536

_GAINS = ["slots", "gains", "repeats"]


@dataclass(frozen=True)
class TagClassifier:
    """A naive Bayes model persisted as two tables.

    `term_uses` has `n_uses` per `tag` and `term`. `tags` has each tag's `log_prior`, the
    `smoothing` added to every count, and `log_total`, the log of its smoothed total term count.
    """

    term_uses: DataFrame
    tags: DataFrame

    @classmethod
    def fit(
        cls,
        tags_df: DataFrame,
        terms_df: DataFrame,
        weight: str,
        path: str,
        smoothing: float = 1.0,
        idf: DataFrame | None = None,
    ) -> "TagClassifier":
        """Fit and save the model, treating each (post, tag) pair as a training example.

        `tags_df` is the output of `distinct_post_tags`, and `terms_df` has one `weight` per
        `post_id` and `term`. If `idf` is given, the weights are counts and the model is trained on
        their TF-IDF. A term's IDF is the same in every post, so it is applied after aggregation
        and only the raw counts are shuffled.
        """
        tf_df = (
            join_tags(terms_df, tags_df)
            .groupBy("tag", "term")
            .agg(F.sum(weight).alias("tf"))
        )
        weights_df = tf_df if idf is None else weigh_terms(tf_df, idf).drop("tf")
        weights_df = write_table(
            weights_df.toDF("tag", "term", "n_uses"), f"{path}/term_uses"
        )
        post_counts_df = count_posts_per_tag(tags_df)
        n_terms = weights_df.agg(count_distinct("term")).scalar()
        smoothed_example_count = post_counts_df.agg(F.sum(col("n_posts") + 1)).scalar()
        totals_df = weights_df.groupBy("tag").agg(F.sum("n_uses").alias("total"))
        tag_params_df = post_counts_df.join(totals_df, "tag", "left").select(
            "tag",
            log((col("n_posts") + 1) / smoothed_example_count).alias("log_prior"),
            lit(smoothing).alias("smoothing"),
            zeroifnull(log(zeroifnull("total") + smoothing * n_terms)).alias(
                "log_total"
            ),
        )
        return cls(weights_df, write_table(tag_params_df, f"{path}/tags"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TagClassifier":
        """Load a model saved by `fit`."""
        return cls(
            spark.read.parquet(f"{path}/term_uses"), spark.read.parquet(f"{path}/tags")
        )

    def parameters(self) -> DataFrame:
        """Return `n_uses`, `log_likelihood` and `log_prior` for each observed (tag, term) pair."""
        return self.term_uses.join(self.tags, "tag").selectExpr(
            "tag",
            "term",
            "n_uses",
            "ln(n_uses + smoothing) - log_total AS log_likelihood",
            "log_prior",
        )

    def top_tags(
        self,
        posts_df: DataFrame,
        terms_df: DataFrame,
        weight: str,
        k: int,
        head_cells: int = HEAD_CELLS,
        tags_per_block: int = TAGS_PER_BLOCK,
    ) -> DataFrame:
        """Return the k most likely tags per `post_id` in `posts_df`: `place`, `tag` and `score`.

        A score is a baseline that treats all of the post's in-vocabulary terms as unseen for the
        tag, plus a log-likelihood gain for each term observed with it. The most frequent terms
        have gains for nearly all tags, so joining them would produce every (post, tag) pair many
        times. They are broadcast instead, up to `head_cells` gains in total. The remaining terms
        are joined, so scores are exact. They are joined to chunks of posts, so a term's gains are
        shuffled once per chunk and (post, tag) pairs are never shuffled during scoring.
        """
        n_tags = self.tags.count()
        block_size = max(min(n_tags, tags_per_block), 1)
        chunk_size = min(get_partition_count(CHUNK_CELLS, block_size), MAX_CHUNK_POSTS)
        positions_df = _assign_chunk_positions(posts_df, chunk_size)
        n_chunks = get_partition_count(positions_df.count(), chunk_size)
        posting = struct("seat", zeroifnull(col(weight).cast("double")).alias("weight"))
        postings_df = (
            terms_df.join(positions_df, "post_id")
            .groupBy("chunk", "term")
            .agg(collect_list(posting).alias("uses"))
            .selectExpr("chunk", "term", "uses.seat AS seats", "uses.weight AS weights")
        )
        vocabulary_df = materialize(
            self.term_uses.select("term").distinct(), "known-terms"
        )
        postings_df = materialize(
            postings_df.join(vocabulary_df, "term", "left_semi"), "post-weights"
        )
        n_blocks = get_partition_count(n_tags, tags_per_block)
        tag_block = pmod(xxhash64("tag"), lit(n_blocks))

        def score_block(block: int) -> DataFrame:
            tags = sorted(self.tags.filter(tag_block == block).collect())
            gains_df = self._gains_by_term(tags)
            n_head_terms = min(head_cells // max(len(tags), 1), MAX_HEAD_TERMS)
            ranked_terms_df = gains_df.select("term", "n_tags").orderBy(
                desc("n_tags"), "term"
            )
            head_gains = gains_df.join(
                broadcast(ranked_terms_df.limit(n_head_terms)), "term", "semi"
            ).toArrow()
            inputs_df = _build_scoring_inputs(
                positions_df, postings_df, gains_df, head_gains
            ).repartitionById(n_chunks, "chunk")
            top_tags_df = _predict_top_k_tags(
                inputs_df, chunk_size, tags, head_gains, k
            )
            # Materializing a block's result releases its broadcast before the next one is built.
            return (
                top_tags_df
                if block == n_blocks - 1
                else materialize(top_tags_df, "best-tags")
            )

        order_by = [rounded_desc("score", SCORE_DECIMALS), "tag"]
        top_tags_df = top_k(
            union_all(map(score_block, range(n_blocks))), ["post_id"], order_by, k
        )
        return top_tags_df.select("post_id", "place", "tag", "score")

    def _gains_by_term(self, tags: list[Row]) -> DataFrame:
        """Return `n_tags`, indexes (`slots`) and `gains` for the `tags` observed with each term.

        Tags with the same count for a term have the same gain, so gains are run-length encoded:
        each is stored once, and `repeats` holds the number of consecutive slots it applies to.
        """
        tag_index_df = create_literal_df(
            self.tags.sparkSession,
            [(tag.tag, index, tag.smoothing) for index, tag in enumerate(tags)],
            f"tag string, slot {'short' if len(tags) <= 2**15 else 'int'}, smoothing double",
        )
        runs = expr(
            "sort_array(collect_list(struct(gain, size(slots) AS n, slots))) AS runs"
        )
        gains_df = (
            self.term_uses.join(broadcast(tag_index_df), "tag")
            .selectExpr("term", "slot", "log1p(n_uses / smoothing) AS gain")
            .repartition("term")
            .groupBy("term", "gain")
            .agg(collect_list("slot").alias("slots"))
            .groupBy("term")
            .agg(F.sum(size("slots")).alias("n_tags"), runs)
            .selectExpr("term", "n_tags", "flatten(runs.slots)", "runs.gain", "runs.n")
            .toDF("term", "n_tags", *_GAINS)
        )
        return materialize(gains_df, "tag-gains")


def _assign_chunk_positions(posts_df: DataFrame, chunk_size: int) -> DataFrame:
    """Assign each `post_id` a `chunk` and a position within it (`seat`), both zero-based."""
    ranked_df = with_running_totals(posts_df.select("post_id").distinct(), ["post_id"])
    positions_df = ranked_df.selectExpr(
        "post_id",
        f"int((place - 1) div {chunk_size}) AS chunk",
        f"int((place - 1) % {chunk_size}) AS seat",
    )
    return materialize(positions_df, "post-seats")


def _build_scoring_inputs(
    positions_df: DataFrame,
    postings_df: DataFrame,
    gains_df: DataFrame,
    head_gains: pa.Table,
) -> DataFrame:
    """Build each chunk's input: one `post_ids` row, plus one row per term with `head_row` or gains.

    Array lengths are bounded by the chunk size and the tag block size.
    """
    head_index = head_gains.select(["term"]).append_column(
        "head_row", [np.arange(len(head_gains))]
    )
    head_index = broadcast(positions_df.sparkSession.createDataFrame(head_index))
    tail_df = gains_df.join(head_index, "term", "left_anti")
    terms_df = (
        postings_df.join(head_index, "term", "left")
        .join(tail_df, "term", "left")
        .drop("term", "n_tags")
    )
    post_ids = expr("sort_array(collect_list(struct(seat, bigint(post_id) AS id))).id")
    chunk_posts_df = positions_df.groupBy("chunk").agg(post_ids.alias("post_ids"))
    return terms_df.unionByName(chunk_posts_df, allowMissingColumns=True)


def _predict_top_k_tags(
    inputs_df: DataFrame, chunk_size: int, tags: list[Row], head_gains: pa.Table, k: int
) -> DataFrame:
    """Accumulate scores term by term for each partition's chunk and return each post's top k tags.

    Regardless of model size, a task holds only the broadcast gains, the scores for its chunk and
    one batch of terms in memory.
    """
    tag_names = pa.array([tag.tag for tag in tags], pa.string())
    log_priors = np.array([tag.log_prior for tag in tags])
    unseen_log_likelihoods = np.array(
        [np.log(tag.smoothing) - tag.log_total for tag in tags]
    )
    step = get_partition_count(STEP_CELLS, max(len(tags), 1))
    broadcast_gains = inputs_df.sparkSession.sparkContext.broadcast(
        head_gains.select(_GAINS).columns
    )

    def accumulate_scores(scores: np.ndarray, batch: pa.RecordBatch) -> None:
        columns = batch.select(["seats", "weights", "head_row", *_GAINS]).columns
        for positions, weights, head_row, *gain_arrays in zip(*columns):
            if not positions.is_valid:
                continue
            if head_row.is_valid:
                gain_arrays = [
                    column[head_row.as_py()] for column in broadcast_gains.value
                ]
            log_likelihoods = unseen_log_likelihoods.copy()
            if gain_arrays[0].is_valid:
                tag_indexes, gains, run_lengths = (
                    array.values.to_numpy() for array in gain_arrays
                )
                log_likelihoods[tag_indexes] += gains.repeat(run_lengths)
            row_indexes = positions.values.to_numpy()
            term_weights = weights.values.to_numpy()
            for start in range(0, len(row_indexes), step):
                row_slice = slice(start, start + step)
                scores[row_indexes[row_slice]] += (
                    term_weights[row_slice, None] * log_likelihoods
                )

    def predict_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        score_sums = np.zeros((chunk_size, len(tag_names)))
        post_ids = []
        for batch in batches:
            accumulate_scores(score_sums, batch)
            post_ids += batch["post_ids"].flatten().to_pylist()
        for start in range(0, len(post_ids), step):
            ids = pa.array(post_ids[start : start + step], pa.int64())
            scores = log_priors + score_sums[start : start + len(ids)]
            rounded_scores = scores.round(SCORE_DECIMALS)
            row_indexes = np.arange(len(ids))
            # Ties are broken by tag name: tags are sorted and argmax returns the first maximum.
            for _ in range(min(k, len(tag_names))):
                best_indexes = rounded_scores.argmax(axis=1)
                rounded_scores[row_indexes, best_indexes] = -np.inf
                columns = [
                    ids,
                    tag_names.take(best_indexes),
                    scores[row_indexes, best_indexes],
                ]
                yield pa.record_batch(columns, ["post_id", "tag", "score"])

    return inputs_df.mapInArrow(
        predict_partition, "post_id long, tag string, score double"
    )
