"""Exact Jaccard self-join on word n-grams using vertical partitioning (Rong et al., 2017).

The global n-gram order is partitioned into fragments, and each set is split into one segment per
fragment. A pair's overlap is computed per fragment and then summed.

Candidate pairs are pruned with the prefix and position filters of Xiao et al. (2008): the first
common n-gram must be in both prefixes, with enough n-grams remaining in both sets to reach the
required overlap. Pairs whose parity bitmaps differ in too many bits are also pruned. Documents with
identical sets are deduplicated before the join.

Frequent n-grams and large duplicate groups are pre-aggregated before the shuffle. The aggregates
are staged and then joined back, because adaptive query execution can only split a skewed key in a
join of two plain tables.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.frames import aggregate
from yieldloom.llm.bitmap_filter import parity_bitmaps, find_candidate_pairs
from yieldloom.llm.components import connected_components
from yieldloom.llm.fragments import compute_overlaps
from yieldloom.llm.ngram_order import OWN_BITS, order_ngrams
from yieldloom.llm.staging import stage_narrow
from yieldloom.sources.scratch import stage

_TILE_SETS = 1024


class JaccardJoin:
    """Link documents whose ``words``-word shingle sets have Jaccard similarity >= ``percent`` %.

    Null texts and texts without words are never linked. Duplicate rows count once. A row whose id
    is null or shared with a different set cannot be identified in a link and remains a singleton.
    Long texts are not truncated. Other columns are ignored, and empty input yields no rows.

    Each task counts about ``slice_ngrams`` n-grams at a time, and each shuffle splits a batch at
    most ``fan_out`` ways. Neither setting affects the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        words: int = 5,
        percent: int = 80,
        slice_ngrams: int = 1_500_000,
        fan_out: int = 4096,
    ):
        self._percent = percent
        self._slice_ngrams = slice_ngrams
        self.membership, shared_ngrams = order_ngrams(
            docs, words, slice_ngrams, fan_out
        )
        distinct_sets = self.membership.filter("doc_id = set_id").select(
            "doc_id", "n_shingles"
        )
        self._sets = stage(
            aggregate(
                shared_ngrams.join(distinct_sets, "doc_id"),
                ["doc_id", "n_shingles"],
                "sort_array(collect_list(rank)) AS ranks",
                "count(*) AS shared",
            ).filter(f"100 * shared >= {percent} * n_shingles")
        )

    def links(self) -> DataFrame:
        """Return all links between distinct sets: ``first`` < ``second``, ``overlap``, ``union``.

        Sets are identified by their ``set_id`` in ``membership``. This enumerates every pair in a
        group of near-duplicates, which :meth:`components` avoids.
        """
        singletons = self._sets.withColumn("component_id", F.col("doc_id"))
        return self._verify(self._pairs_across_components(singletons))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id).

        Each set is first compared with one leader per prefix n-gram, which connects a group of
        near-duplicates with a linear number of comparisons. The remaining candidates are then
        verified, skipping pairs that are already in the same component.
        """
        labels = connected_components(self._linked(self._pairs_with_leaders()))
        labelled_sets = self._sets.join(labels, "doc_id", "left").withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
        new_edges = self._linked(self._pairs_across_components(labelled_sets))
        if not new_edges.isEmpty():
            labels = connected_components(labels.union(new_edges))
        return self.membership.join(
            labels.toDF("set_id", "root"), "set_id", "left"
        ).selectExpr(
            "doc_id", "n_shingles", "coalesce(root, set_id, doc_id) AS component_id"
        )

    @cached_property
    def _postings(self) -> DataFrame:
        """Inverted index of the prefix n-grams that can be a linked pair's first common n-gram.

        ``reach`` is the largest partner set size that passes the position filter at that n-gram.
        An n-gram's ``leader`` is the set that maximizes ``reach - n_shingles``. Among n-grams that
        occur in exactly the same documents, only the first is indexed.
        """
        percent = self._percent
        prefixes = self._sets.selectExpr(
            "doc_id",
            "n_shingles",
            "shared",
            f"slice(ranks, 1, shared + 1 - ({percent} * n_shingles + 99) div 100) AS prefix",
        ).selectExpr("*", "posexplode(prefix) AS (position, rank)")
        is_run_start = (
            f"position = 0 OR shiftright(rank ^ prefix[position - 1], {OWN_BITS}) != 0"
        )
        postings = prefixes.filter(is_run_start).selectExpr(
            f"shiftright(rank, {OWN_BITS}) AS rank",
            "doc_id",
            "n_shingles",
            f"{100 + percent}L * (shared - position) div {percent} - n_shingles AS reach",
        )
        buckets = aggregate(
            postings,
            ["rank"],
            f"count(*) div {_TILE_SETS} + 1 AS tiles",
            "count(*) AS sets",
            "min(n_shingles) AS least_size",
            "max(reach) AS most_reach",
            "min(struct(n_shingles - reach AS lack, doc_id, n_shingles, reach)) AS leader",
        ).filter("sets > 1")
        return stage(
            postings.join(stage_narrow(buckets), "rank")
            .filter("reach >= least_size AND most_reach >= n_shingles")
            .select(*postings.columns, "tiles", "leader")
        )

    def _pairs_with_leaders(self) -> DataFrame:
        return self._postings.filter(
            "doc_id != leader.doc_id AND reach >= leader.n_shingles AND leader.reach >= n_shingles"
        ).select("doc_id", "leader.doc_id")

    def _pairs_across_components(self, labelled_sets: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets have different ``component_id`` values.

        Long posting lists are split into tiles. At least one set in each pair is outside its
        leader's component, so only those sets are used as the probe side.
        """
        postings = stage(
            self._postings.join(labelled_sets["doc_id", "component_id"], "doc_id")
        )
        leaders = postings.filter("doc_id = leader.doc_id").select(
            "rank", "component_id"
        )
        probes = stage_narrow(postings.join(leaders, leaders.columns, "left_anti"))
        probe_tiles = aggregate(
            probes, ["rank"], f"count(*) div {_TILE_SETS} + 1 AS seeker_tiles"
        )

        def bucketize(side: DataFrame, is_probe: bool) -> DataFrame:
            salt_col, explode_col = (
                ("seeker_tiles", "tiles") if is_probe else ("tiles", "seeker_tiles")
            )
            return (
                side.join(probe_tiles, "rank")
                .withColumn(salt_col, F.pmod(F.xxhash64("doc_id"), salt_col))
                .withColumn(
                    explode_col, F.expr(f"explode(sequence(0L, {explode_col} - 1))")
                )
                .selectExpr(
                    "xxhash64(rank, seeker_tiles, tiles) AS bucket",
                    "doc_id",
                    "reach",
                    f"{is_probe} AS seeks",
                )
            )

        entries = stage(
            bucketize(probes, is_probe=True).union(bucketize(postings, is_probe=False))
        )
        bitmap = F.arrow_udf(parity_bitmaps, "binary")("ranks")
        return find_candidate_pairs(
            entries, labelled_sets.withColumn("bitmap", bitmap), self._percent
        )

    def _linked(self, candidates: DataFrame) -> DataFrame:
        return stage_narrow(self._verify(candidates).select("first", "second"))

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs whose total overlap meets the similarity threshold."""
        pair_exprs = ["least(a, b) AS first", "greatest(a, b) AS second"]
        pairs = stage_narrow(
            candidates.toDF("a", "b").selectExpr(*pair_exprs).distinct()
        )
        overlaps = compute_overlaps(pairs, self._sets, self._slice_ngrams)
        return overlaps.filter(100 * F.col("overlap") >= self._percent * F.col("union"))


def drop_near_duplicates(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the row of ``docs`` with the smallest id in each component, with all its columns.

    Only rows with a duplicate id are compared by text, to deduplicate repeated rows.
    """
    drop_ids = stage(components.filter("doc_id != component_id").select("doc_id"))
    retained = docs.join(drop_ids, docs["doc_id"] == drop_ids["doc_id"], "left_anti")
    duplicate_ids = stage(
        aggregate(docs, ["doc_id"], "count(*) AS rows").filter("rows > 1")
    )
    if duplicate_ids.isEmpty():
        return retained
    same_id = docs["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    deduped = retained.join(duplicate_ids, same_id, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return retained.join(duplicate_ids, same_id, "left_anti").union(deduped)
