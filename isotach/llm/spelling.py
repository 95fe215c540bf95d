"""Group rare spelling variants under a more frequent word at edit distance 1.

The vocabulary is indexed in a :mod:`~isotach.llm.count_trie`. Spark traverses the upper levels until
every subtree fits in one task. Each task then searches its subtree depth first and verifies the
candidates in the leaves it reaches. No task or broadcast holds the whole vocabulary.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.arrays import from_matrix
from isotach.joins import null_safe_join, shuffle_join
from isotach.llm.corpus import lower_ascii, select_texts
from isotach.llm.count_trie import DETOURS, GROUPS, CountTrie, WordBatch
from isotach.workspace import Spool, checkpoint, get_shuffle_partitions, spools

LATIN_LETTERS = "A-Za-zÀ-ÿ"
SUBTREE_WORDS = 15_000
LEAF_WORDS = 128
SEARCHES_PER_WORD = 2


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``.

    ``letters`` is the body of a regex character class. A-Z is lowercased; null text yields no rows.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    words = select_texts(docs).select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn("word", lower_ascii(F.col("word")))


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    subtree_words: int = SUBTREE_WORDS,
    leaf_words: int = LEAF_WORDS,
) -> DataFrame:
    """Map spelling variants to their canonical form.

    Returns one row per distinct ``word`` with at least ``min_length`` code points and ``min_count``
    occurrences. The columns are ``word``, ``form``, ``root``, ``n`` (occurrence count), ``n_near``
    (neighbour count) and ``form_n``. Two words are neighbours if they differ by exactly one
    inserted, deleted or substituted code point.

    ``form`` is the most frequent neighbour, with ties broken by code-point order, provided its
    count is at least ``dominance`` times the word's ``n``; otherwise it is null. ``root`` is the
    last word in the chain of forms, or the word itself if it has no form.

    Null words are ignored, duplicate rows are counted, and words may have any length and script.
    ``subtree_words`` and ``leaf_words`` limit the work per task and do not affect the result.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    word, n = F.col("word"), F.col("n")
    word_counts = occurrences.groupBy(F.make_valid_utf8(word)).count().toDF("word", "n")
    # Tie the length filter to the count so it runs once per distinct word, not once per input row.
    vocabulary = word_counts.filter(
        F.when(n >= min_count, F.length(word)) >= min_length
    )
    with spools() as stored:
        words = stored(vocabulary.withColumn("counts", _letter_group_counts(word)))
        pairs = _find_near_pairs(words, subtree_words, leaf_words, stored)
        top_neighbour = F.min(F.struct(-F.col("near_n"), "near", "near_n")).alias(
            "best"
        )
        neighbour_stats = pairs.groupBy("word").agg(
            F.count("*").alias("n_near"), top_neighbour
        )
        form = F.when(F.col("best.near_n") >= dominance * n, F.col("best"))
        forms = shuffle_join(
            words.drop("counts"), neighbour_stats, ["word"], "left"
        ).select(
            "word",
            form["near"].alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            form["near_n"].alias("form_n"),
        )
        forms = checkpoint(forms)
    root = F.coalesce("root", "word").alias("root")
    with_roots = shuffle_join(forms, _resolve_roots(forms), ["word"], "left")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def _letter_group_counts(word: Column) -> Column:
    def count_letter_groups(words: pa.Array) -> pa.Array:
        return from_matrix(WordBatch(words).counts.astype(np.int32))

    return F.arrow_udf(count_letter_groups, "array<int>")(word)


def _find_near_pairs(
    words: DataFrame, subtree_words: int, leaf_words: int, stored: Spool
) -> DataFrame:
    """Pair each ``word`` with every neighbour (``near``) and that neighbour's count (``near_n``).

    Anagrams share a leaf, and comparing two hot leaves pairwise would take quadratic time. Each hot
    leaf is therefore reduced to one representative in the trie. Words whose search reaches it are
    verified against the full leaf with a join.
    """
    representative = F.when(F.count("*") > leaf_words, F.min("word")).alias("delegate")
    hot_leaves = checkpoint(words.groupBy("counts").agg(representative).dropna())
    n_hot_leaves = hot_leaves.count()
    is_hot = F.col("crowded")
    flagged = null_safe_join(words, hot_leaves, ["counts"], "left", n_hot_leaves)
    flagged = flagged.withColumn("crowded", F.isnotnull("delegate"))
    trie_words = flagged.filter(~is_hot | (F.col("word") == F.col("delegate"))).drop(
        "delegate"
    )
    pairs = _search_subtrees(
        stored(_walk_upper_levels(trie_words, subtree_words)), subtree_words
    )
    if not n_hot_leaves:
        return pairs
    pairs = stored(pairs)
    deferred = shuffle_join(
        flagged, pairs.filter(F.isnull("near")), ["word"], "left_semi"
    )
    hot_pairs = _match_hot_leaves(
        stored(deferred.filter(~is_hot).unionByName(flagged.filter(is_hot)))
    )
    return pairs.dropna(subset="near").unionByName(hot_pairs)


def _walk_upper_levels(words: DataFrame, subtree_words: int) -> DataFrame:
    """Expand each word's search to every reachable ``node`` whose subtree fits in one task.

    A node is identified by its prefix of letter-group counts. The search with ``spent == 0`` ends
    at the subtree that contains the word itself.
    """
    node, cost = F.col("node"), F.col("spent")
    searches = words.withColumns({"node": F.slice("counts", 1, 0), "spent": F.lit(0)})
    for depth in range(GROUPS):
        node_sizes = words.groupBy(F.slice("counts", 1, depth).alias("node")).count()
        large_nodes = checkpoint(node_sizes.filter(F.col("count") > subtree_words))
        if not (n_large_nodes := large_nodes.count()):
            break
        exact_count = F.col("counts")[depth]
        edited_count = exact_count + F.get(F.lit(list(DETOURS)), cost)
        exact_state = _search_state(F.array_append(node, exact_count), cost)
        edited_state = _search_state(F.array_append(node, edited_count), cost + 1)
        next_states = (
            F.when(F.isnull("count"), F.array(_search_state(node, cost)))
            .when(edited_count >= 0, F.array(exact_state, edited_state))
            .otherwise(F.array(exact_state))
        )
        with_sizes = null_safe_join(
            searches, large_nodes, ["node"], "left", n_large_nodes
        )
        searches = with_sizes.select(*words.columns, F.inline(next_states))
    return searches.drop("counts")


def _search_state(node: Column, cost: Column) -> Column:
    return F.struct(node.alias("node"), cost.alias("spent"))


def _search_subtrees(searches: DataFrame, subtree_words: int) -> DataFrame:
    """Search each subtree, replicating hot ones and splitting their searches across the replicas."""
    is_own_subtree = F.col("spent") == 0
    n_replicas = F.ceil(F.count("*") / (SEARCHES_PER_WORD * subtree_words)).alias(
        "copies"
    )
    subtrees = searches.groupBy("node").agg(
        n_replicas, F.bool_or(is_own_subtree).alias("exists")
    )
    subtrees = checkpoint(subtrees.filter("exists").drop("exists"))

    salt = F.pmod(F.xxhash64("word"), F.col("copies"))
    all_salts = F.sequence(F.lit(0), F.col("copies") - 1)
    salted = null_safe_join(searches, subtrees, ["node"], right_rows=subtrees.count())
    salted = salted.withColumn(
        "copy", F.explode(F.when(is_own_subtree, all_salts).otherwise(F.array(salt)))
    )
    role_flags = is_own_subtree.alias("resident"), (F.col("copy") == salt).alias(
        "searching"
    )
    return (
        salted.select("node", "copy", "word", "n", "crowded", *role_flags)
        .repartition(get_shuffle_partitions(searches.sparkSession), "node", "copy")
        .groupBy("node", "copy")
        .applyInArrow(_search_subtree, "word string, near string, near_n long")
    )


def _search_subtree(rows: pa.Table) -> pa.Table:
    """Return neighbour pairs in both directions; a null ``near`` defers a word to the hot-leaf join."""
    texts = rows["word"].combine_chunks()
    words = WordBatch(texts)
    is_hot = rows["crowded"].to_numpy()
    trie_rows, query_rows = (
        np.flatnonzero(rows[role]) for role in ("resident", "searching")
    )
    word_chunks = []
    near_chunks = []
    is_deferred = np.zeros(len(rows), bool)
    for a, b, cost in CountTrie(words.counts[trie_rows]).search(
        words.counts[query_rows]
    ):
        a, b = query_rows[a], trie_rows[b]
        is_hot_pair = is_hot[a] | is_hot[b]
        is_deferred[a[is_hot_pair]] = is_deferred[b[is_hot_pair]] = True
        is_match = ~is_hot_pair & words.one_edit_apart(a, b)
        # Pairs within a leaf are found in both directions; all other pairs need their reverse added.
        needs_reverse = is_match & (cost > 0)
        word_chunks += [a[is_match], b[needs_reverse]]
        near_chunks += [b[is_match], a[needs_reverse]]
    word_indices = np.concatenate([*word_chunks, np.flatnonzero(is_deferred)])
    near_indices = pa.chunked_array(
        [*near_chunks, pa.nulls(is_deferred.sum(), pa.int64())]
    )
    columns = (
        texts.take(word_indices),
        texts.take(near_indices),
        rows["n"].take(near_indices),
    )
    return pa.table(columns, ["word", "near", "near_n"])


def _match_hot_leaves(words: DataFrame) -> DataFrame:
    """Return the neighbour pairs with at least one word in a hot leaf (``crowded``).

    Neighbours have the same prefix and suffix around the edit once a letter is deleted from both
    words, or from the longer one only, so these form the join key. The number of words per key is
    bounded by the alphabet size.
    """
    word, position = F.col("word"), F.col("at")
    with_ids = words.select(F.xxhash64(word).alias("id"), "word", "n", "crowded")
    edit_keys = (
        with_ids.withColumn("cut", F.explode(F.lit([0, 1])))
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.length(word))))
        .filter(position + F.col("cut") <= F.length(word))
        .withColumn(
            "gap",
            F.xxhash64(
                F.left(word, position), F.substr(word, position + F.col("cut") + 1)
            ),
        )
        .select("gap", "cut", "id", "crowded")
    )
    near_keys = edit_keys.toDF("gap", "near_cut", "near_id", "near_crowded")
    key_matches = shuffle_join(edit_keys, near_keys, ["gap"]).filter(
        "cut + near_cut > 0"
    )
    id_pairs = (
        key_matches.filter("crowded OR near_crowded").select("id", "near_id").distinct()
    )
    candidates = shuffle_join(id_pairs, with_ids, ["id"])
    candidates = shuffle_join(
        candidates, with_ids.toDF("near_id", "near", "near_n", "other"), ["near_id"]
    )
    verified = candidates.filter("crowded OR other").filter(
        F.levenshtein(word, "near", 1) == 1
    )
    return verified.select("word", "near", "near_n")


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping, doubling the hops per pass."""
    edges = forms.select("word", F.col("form").alias("root")).dropna()
    while True:
        with_next_hop = checkpoint(
            shuffle_join(edges, edges.toDF("root", "further"), ["root"], "left")
        )
        edges = with_next_hop.select(
            "word", F.coalesce("further", "root").alias("root")
        )
        if with_next_hop.dropna(subset="further").isEmpty():
            return edges
