"""Detect the licence of every file in a set of repositories. No Python runs on the executors.

Headers and licence files are converted to sparse TF-IDF vectors of unigrams and bigrams, then
joined to licence templates by term to compute cosine similarity. A file that declares no licence
inherits from the nearest ancestor directory containing a licence file, resolved by joining on paths.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.joins import (
    null_safe_join,
    salted_lookup,
    shuffle_join,
    broadcast_if_small,
    top_n_per_group,
)
from isotach.llm.license_templates import (
    LICENSE_MARKERS,
    ALL_RIGHTS_RESERVED,
    SPDX_TAG_PREFIX,
    TEMPLATES,
)
from isotach.workspace import Spool, checkpoint, get_shuffle_partitions, spools

UNRECOGNISED = "NOASSERTION"

LICENSE_FILE_PATTERN = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([-_][^/.]*([.][0-9]+)*)?([.](txt|md|rst|lesser))?\z"
LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|rights reserved|permission|public domain|redistribut|warrant"
    r"|(released|distributed) under|cc0 1"
)
BLANK_LINE = r"\n[^\p{L}\p{N}\n]*+\n"
SENTENCE_END = r"[\r\n]|(?<=[\p{L}\p{N}]{2})[.] "
WORD = r"\p{L}+|\p{N}+(?:[.][1-9]\p{N}*)?"
# Replacements that normalize equivalent spellings in a notice.
SYNONYMS = {
    "licenc": "licens",
    r"(?<=\d)([.]0\b|-only|-or-later)": "",
    r"v[.]? ?(?=\d)": " version ",
}
# A small number directly after one of these words is treated as a version.
VERSION_PREFIXES = (
    "version|license|apache|mpl|gpl|lgpl|agpl|mit|bsd|by|attribution|nc|nd|sa"
)
VERSION_PREFIXES += "|noncommercial|noderivatives|noderivs|sharealike"
# An SPDX identifier with an optional exception, and the operators that combine identifiers.
SPDX_ID_PATTERN = r"[(]*([\w.+-]+)(?: WITH [\w.-]+)?[)]*"
SPDX_OPERATOR_PATTERN = " (?:OR|AND) "
# Licence texts mention other licences later on, so only the first paragraphs are scored separately.
TITLE_PARAGRAPHS = 2


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Detect the licence of each row of ``files`` (``doc_id``, ``repo``, ``path``, ``text``).

    Returns ``doc_id``, ``repo``, ``path``, ``license``, ``similarity``, ``origin`` (``header``,
    ``license_file`` or ``inherited``) and ``license_path``, the file that declares the licence. The
    last four are null if no licence applies. A header may appear anywhere in the text.

    A notice must also name the same family, variant and version as its template. One that is only
    similar yields ``NOASSERTION``, as does an unknown SPDX tag or an unmatched licence file, and
    this still overrides any inherited licence. Licence files are matched on full text and on title.
    SPDX tags take precedence over notices; a compound expression is returned verbatim if all its
    licences are known. Multiple notices are ranked by weighted term overlap with their templates,
    then by licence name; "all rights reserved" is used only as a fallback.

    Null or empty text has no notice, a file with a null path inherits nothing, and a null ``repo``
    is treated as a separate repository. Rows are scanned independently, regardless of ``doc_id``.
    """
    string_cols = [F.col(name).cast("string") for name in ("repo", "path", "text")]
    is_license_file = F.coalesce(
        F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)
    ).alias("governs")
    parsed_df = files.select("doc_id", *string_cols).select(
        F.monotonically_increasing_id().alias("file"),
        "doc_id",
        "repo",
        "path",
        _directory(F.col("path")).alias("directory"),
        is_license_file,
        _extract_notices(F.col("text"), is_license_file).alias("notices"),
        F.regexp_extract(
            "text",
            f"{SPDX_TAG_PREFIX}((?:{SPDX_ID_PATTERN}{SPDX_OPERATOR_PATTERN}){{0,99}}{SPDX_ID_PATTERN})",
            1,
        ).alias("tag"),
    )
    templates_df = files.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(
            F.lit([list(template) for template in templates]).cast(
                "array<array<string>>"
            )
        )
    )
    templates_df = templates_df.select("pos", F.col("col")[0], F.col("col")[1])
    with spools() as spool:
        spooled_df = spool(parsed_df)
        index = _build_template_index(
            templates_df.toDF("template", "license", "text"), len(templates)
        )
        notices = spool(_explode_notices(spooled_df))
        distinct_notices = notices.select("notice", "text").distinct()
        notice_matches = spool(
            _match_templates(
                distinct_notices, index, len(templates), min_similarity, spool
            )
        )
        file_matches = _best_matches(
            salted_lookup(notices.drop("text"), notice_matches, ["notice"], ["file"])
        )
        declared_df = null_safe_join(
            spooled_df.drop("notices", "tag"), file_matches, ["file"], "left"
        )
        fallback_license = F.when(F.col("governs"), UNRECOGNISED)
        declared_df = spool(
            declared_df.withColumn("license", F.coalesce("license", fallback_license))
        )
        inherited_df = _resolve_inherited_licenses(declared_df, spool)
        joined_df = salted_lookup(
            declared_df, inherited_df, ["repo", "directory"], ["file"]
        )

        origin = F.when(F.col("governs"), "license_file").otherwise("header")
        declared_finding = F.when(F.col("license").isNotNull(), _finding_struct(origin))
        resolved_df = joined_df.withColumn(
            "finding", F.coalesce(declared_finding, "finding")
        )
        return checkpoint(resolved_df.select("doc_id", "repo", "path", "finding.*"))


def _directory(path: Column) -> Column:
    """Return a path's directory with a trailing slash, or an empty string at the repository root."""
    segments = F.regexp_extract_all(path, F.lit("(?<![^/])(?![.]/)[^/]++/"), 0)
    return F.array_join(segments, "")


def _extract_notices(text: Column, is_license_file: Column) -> Column:
    """Extract the candidate licence notices from a text.

    Candidates are the sentences and paragraphs containing legal keywords, those paragraphs
    concatenated, and the full text of a licence file.
    """

    def extract_legal_parts(content: Column, delimiter: str) -> Column:
        return F.filter(
            F.split(content, delimiter), lambda part: part.rlike(LEGAL_KEYWORD_PATTERN)
        )

    def build_candidates(paragraphs: Column) -> Column:
        individual = F.when(
            is_license_file, F.slice(paragraphs, 1, TITLE_PARAGRAPHS)
        ).otherwise(paragraphs)
        sentences = extract_legal_parts(F.array_join(individual, "\n"), SENTENCE_END)
        combined = F.array(
            F.array_join(paragraphs, "\n"), F.when(is_license_file, text)
        )
        return F.array_distinct(
            F.array_compact(F.concat(sentences, individual, combined))
        )

    # Bind the paragraphs through transform() so the text is only split once.
    notices = F.transform(
        F.array(extract_legal_parts(text, BLANK_LINE)), build_candidates
    )[0]
    return F.when(is_license_file | text.rlike(LEGAL_KEYWORD_PATTERN), notices)


def _explode_notices(files: DataFrame) -> DataFrame:
    """Return a row per ``file`` and notice ``text``, with its hash. Tags yield a row per licence."""
    tag_notices = F.transform(
        F.split("tag", SPDX_OPERATOR_PATTERN),
        lambda part: F.concat(
            F.lit(SPDX_TAG_PREFIX), F.regexp_extract(part, SPDX_ID_PATTERN, 1)
        ),
    )
    texts = F.when(F.col("tag") != "", tag_notices).otherwise(F.col("notices"))
    notices = files.select("file", "tag", F.explode(texts).alias("text"))
    return notices.withColumn("notice", F.unhex(F.sha2("text", 256)))


def _words() -> Column:
    normalized = F.lower("text")
    for pattern, replacement in SYNONYMS.items():
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return F.regexp_extract_all(normalized, F.lit(WORD), 0)


def _extract_markers() -> Column:
    """Return the ``LICENSE_MARKERS`` and versions in ``words``, or null if no marker matches."""
    text = F.array_join("words", " ")
    markers = [
        F.when(text.rlike(rf"\b(?:{marker})\b"), marker) for marker in LICENSE_MARKERS
    ]
    versions = F.regexp_extract_all(
        text, F.lit(rf"\b(?:{VERSION_PREFIXES}) (\d(?:[.]\d+)?)\b"), 1
    )
    joined_markers = F.nullif(F.concat_ws(",", *markers), F.lit(""))
    return F.concat(
        joined_markers, F.array_join(F.sort_array(F.array_distinct(versions)), ",")
    )


def _term_frequencies(tokenized_df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the log-scaled ``frequency`` of each hashed unigram and bigram of ``words`` per text."""
    exploded_df = tokenized_df.select(
        *keys, "words", F.posexplode_outer("words").alias("place", "word")
    )
    next_word = F.get("words", F.col("place") + 1)
    ngram_hashes = F.array(
        F.xxhash64("word"), F.when(next_word.isNotNull(), F.xxhash64("word", next_word))
    )
    terms = exploded_df.dropna(subset="word").select(
        *keys, F.explode(ngram_hashes).alias("term")
    )
    grouped = terms.dropna(subset="term").groupBy(*keys, "term")
    return grouped.agg((1 + F.log(F.count("*"))).alias("frequency"))


def _idf(doc_frequency: Column, n_templates: int) -> Column:
    return 1 + F.log((1 + n_templates) / (1 + doc_frequency))


def _build_template_index(templates_df: DataFrame, n_templates: int) -> DataFrame:
    """Compute the IDF (``rarity``) and L2-normalized TF-IDF (``share``) per template and term.

    IDF is computed from the templates only, so a licence is detected however common it is in files.
    """
    tokenized_df = templates_df.withColumn("words", _words()).withColumn(
        "required", _extract_markers()
    )
    terms = _term_frequencies(tokenized_df, ["template", "license", "required"])
    idf = _idf(F.count("*").over(Window.partitionBy("term")), n_templates)
    weight = F.col("frequency") * F.col("rarity")
    norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    return checkpoint(
        terms.withColumn("rarity", idf).withColumn("share", weight / norm)
    )


def _match_templates(
    notices: DataFrame,
    index: DataFrame,
    n_templates: int,
    min_similarity: float,
    spool: Spool,
) -> DataFrame:
    """Return the best ``license`` and ``similarity`` per distinct ``notice`` meeting the threshold."""
    # Repartition by notice once and reuse it for every aggregation below to avoid shuffling terms.
    tokenized_df = spool(notices.select("notice", _words().alias("words")))
    partitioned_df = tokenized_df.repartition(
        get_shuffle_partitions(tokenized_df.sparkSession), "notice"
    )
    index_size = index.count()
    template_cols = ["template", "license", "required"]
    idf_lookup = broadcast_if_small(
        index.select("term", "rarity").distinct(), index_size
    )
    postings = broadcast_if_small(index.select("term", "template", "share"), index_size)
    weight = F.col("frequency") * F.coalesce("rarity", _idf(F.lit(0), n_templates))
    terms = _term_frequencies(partitioned_df, ["notice"]).join(
        idf_lookup, "term", "left"
    )
    norms = terms.groupBy("notice").agg(F.sqrt(F.sum(weight**2)).alias("length"))
    dot_product = F.sum(weight * F.col("share")).alias("shared")
    dot_products = (
        terms.join(postings, "term").groupBy("notice", "template").agg(dot_product)
    )
    similarity = F.round(F.col("shared") / F.col("length"), 6)
    candidates = shuffle_join(dot_products, norms, ["notice"]).withColumn(
        "similarity", similarity
    )
    candidates = candidates.filter(F.col("similarity") >= min_similarity)

    with_markers = shuffle_join(
        candidates,
        tokenized_df.select("notice", _extract_markers().alias("marks")),
        ["notice"],
    )
    with_markers = with_markers.join(
        broadcast_if_small(index.select(template_cols).distinct(), n_templates),
        "template",
    )
    markers_match = F.isnull("required") | F.col("required").eqNullSafe(F.col("marks"))
    top_matches = top_n_per_group(
        with_markers, ["notice"], [~markers_match, F.desc("similarity"), "license"]
    )
    license_id = (
        F.when(markers_match, F.col("license")).otherwise(UNRECOGNISED).alias("license")
    )
    return top_matches.select(
        "notice", license_id, "similarity", F.round("shared", 6).alias("shared")
    )


def _best_matches(notices: DataFrame) -> DataFrame:
    """Return the best ``license`` and ``similarity`` per ``file`` with a tag or a matched notice."""
    license_id, tag = F.col("license"), F.col("tag")
    order = [
        license_id == ALL_RIGHTS_RESERVED,
        license_id == UNRECOGNISED,
        F.desc("shared"),
        license_id,
        F.desc("similarity"),
    ]
    text_matches = top_n_per_group(
        notices.filter((tag == "") & license_id.isNotNull()), ["file"], order
    )
    all_known = F.bool_and(F.coalesce(license_id != UNRECOGNISED, F.lit(False)))
    spdx_expression = F.when(F.count("*") > 1, tag).otherwise(F.min(license_id))
    tag_matches = notices.filter(tag != "").groupBy("file", "tag")
    tag_matches = tag_matches.agg(
        F.when(all_known, spdx_expression).otherwise(UNRECOGNISED), F.min("similarity")
    )
    matches = text_matches.select("file", "license", "similarity").union(
        tag_matches.drop("tag")
    )
    return matches.withColumn(
        "similarity", F.when(license_id != UNRECOGNISED, F.col("similarity"))
    )


def _finding_struct(origin: Column) -> Column:
    path = F.col("path").alias("license_path")
    return F.struct("license", "similarity", origin.alias("origin"), path)


def _resolve_inherited_licenses(files: DataFrame, spool: Spool) -> DataFrame:
    """Return the ``finding`` of the nearest licence file at or above each ``directory``, per ``repo``."""
    order = [F.desc("similarity"), "license", "path"]
    license_files = top_n_per_group(
        files.filter("governs"), ["repo", "directory"], order
    ).select(
        "repo",
        F.col("directory").alias("ancestor"),
        _finding_struct(F.lit("inherited")).alias("finding"),
    )
    segments = F.regexp_extract_all("directory", F.lit("[^/]+/"), 0)
    directories = (
        files.select("repo", "directory").distinct().withColumn("folders", segments)
    )
    depths = F.sequence(F.lit(0), F.array_size("folders"))
    levels = directories.withColumn("depth", F.explode(depths))
    ancestor = F.array_join(F.slice("folders", 1, F.col("depth")), "").alias("ancestor")
    ancestors = spool(levels.select("repo", "directory", "depth", ancestor))
    candidates = salted_lookup(
        ancestors, license_files, ["repo", "ancestor"], ["directory"], "inner"
    )
    return candidates.groupBy("repo", "directory").agg(
        F.max_by("finding", "depth").alias("finding")
    )
