"""Replace personal data (PII) with realistic surrogates. No Python runs on the executors.

Each surrogate is derived from an HMAC of the entity under a secret key. It preserves the entity's
type, script and format: digits map to digits, vowels to vowels of the same alphabet, card and
account numbers get valid check digits, given names keep their gender and surnames their gendered
suffix. Mentions that differ only in case or punctuation are normalized to one entity, which has the
same surrogate across the corpus.
"""

import functools
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.joins import null_safe_join, salted_lookup, top_n_per_group
from isotach.llm import entities
from isotach.llm.corpus import look_up
from isotach.sources.store import publish
from isotach.workspace import Spool, checkpoint, new_folder, spools

# Replacement alphabet per character class. The first match applies; other characters are unchanged.
ALPHABETS = {
    r"\d": "0123456789",
    "[aeiou]": "aeiou",
    "[à-æè-ïò-öø-ü]": "áàâäéèêíîóôöúü",
    r"\p{IsLatin}": "bcdfghklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    "[αάεέηήιίοόυύωώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرزسشعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסעפקרשת",
    r"[\p{IsDevanagari}&&\p{L}]": "कगचजतदनपबमयरलवसह",
    r"\p{IsHiragana}": "あいうかきさしたちなはまみやらり",
    r"\p{IsKatakana}": "アイウカキサシタチナハマミヤラリ",
    r"\p{IsHangul}": "김이박최정강조윤민서지현수영",
    f"[{entities.HAN_SURNAMES}]": entities.HAN_SURNAMES,
    f"[{entities.HAN_FEMALE}]": entities.HAN_FEMALE,
    f"[{entities.HAN_MALE}]": entities.HAN_MALE,
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴明华文平安林",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
# Suffixes for synthetic given names, by script and gender.
GIVEN_ENDINGS = {
    "Latin female": "ia",
    "Latin male": "o",
    "Cyrillic female": "ия",
    "Cyrillic male": "ий",
    "Greek female": "ία",
    "Greek male": "ος",
    "Arabic female": "ة",
    "Arabic male": "ان",
}
NUMERIC_ENTITY_TYPES = ["card", "iban", "national_id", "phone"]
ENTITY_KEY_COLUMNS = ["type", "value"]

# A word is a name corpus-wide if it is detected as one in at least this fraction of its texts.
NAME_SHARE = 0.1
# An entity's format is considered exhausted once this many consecutive candidates are all taken.
CANDIDATES_PER_FORMAT = 1024
MAX_PASSES = 64


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize each row, returning ``doc_id``, ``text``, ``n_entities`` and ``entities``.

    Replaces email addresses, phone, card, account and national ID numbers, IP addresses, secrets
    and personal names. ``entities`` lists the ``type`` and ``surrogate`` of each in text order,
    never the original value. A person is detected by a title or a common given name. Each part of
    that name is then replaced throughout the text, and in all other texts unless they mostly use it
    as an ordinary word. All other text is unchanged, and null text stays null. Rows are rewritten
    regardless of ``doc_id``, and duplicate rows produce the same text.

    Distinct entities never share a surrogate, and no surrogate collides with an entity found in the
    corpus. A given name is replaced with a listed name that appears in no text, or a synthetic one
    when those run out. A surrogate is extended by one character only when its format is exhausted
    (see ``CANDIDATES_PER_FORMAT``). IPv4 addresses cannot be extended and raise ``RuntimeError``.

    Query plans and event logs contain values derived from ``key`` and must be protected like the
    key itself. The result is backed by a copy of the original texts in the session's shared folder,
    so make sure that folder expires.
    """
    scanned = publish(_scan(docs), new_folder(docs.sparkSession, "scanned"), "texts")
    with spools() as stored:
        names = _detect_names(scanned, stored)
        rows_with_names = checkpoint(
            names.select("row", F.lit(True).alias("named")).distinct()
        )
        flagged = null_safe_join(
            scanned, rows_with_names, ["row"], "left", rows_with_names.count()
        )
        has_pii = F.col("structured") | F.isnotnull("named")
        split_texts = stored(_split_on_mentions(flagged.filter(has_pii)))
        mentions = stored(_extract_mentions(split_texts, names))
        distinct_entities = stored(
            mentions.dropna(subset="type")
            .select(*ENTITY_KEY_COLUMNS, "pool")
            .distinct()
        )
        surrogates = _assign_surrogates(
            distinct_entities, _unused_given_names(scanned), key, stored
        )
        with_surrogates = salted_lookup(
            mentions, surrogates, ENTITY_KEY_COLUMNS, ["row"]
        )
        rewritten = checkpoint(_rewrite_texts(split_texts, with_surrogates))
    empty_entities = F.array().cast(rewritten.schema["entities"].dataType)
    unchanged = flagged.filter(~has_pii).select(
        "doc_id", "text", empty_entities.alias("entities")
    )
    n_entities = F.size("entities").cast("long").alias("n_entities")
    return unchanged.unionByName(rewritten).select(
        "doc_id", "text", n_entities, "entities"
    )


def _scan(docs: DataFrame) -> DataFrame:
    """Run the detection patterns over all texts in a single pass."""
    text = F.col("text").cast("string")
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        text,
        F.coalesce(text.rlike(entities.STRUCTURED_ENTITY_PATTERN), F.lit(False)).alias(
            "structured"
        ),
        F.array_distinct(F.regexp_extract_all(text, F.lit(entities.PERSON), 0)).alias(
            "people"
        ),
        F.array_distinct(entities.extract_name_candidates(text)).alias("words"),
    )


def _detect_names(scanned: DataFrame, stored: Spool) -> DataFrame:
    """Return each word treated as a ``name`` in a ``row``, with its ``pool`` if it is a given name."""
    people = scanned.select("row", F.explode("people").alias("person"))
    name_parts = stored(
        people.select("row", F.inline(entities.split_person_name(F.col("person"))))
    )
    pool = entities.name_pool(F.col("name"), F.min("gender")).alias("pool")
    name_stats = stored(
        name_parts.groupBy("name").agg(pool, F.count_distinct("row").alias("shown"))
    )
    words = scanned.select("row", F.explode("words").alias("name"))
    occurrences = stored(look_up(words, name_stats, ["name"], ["row"], "inner"))
    is_global_name = F.max("shown") >= NAME_SHARE * F.count("*")
    global_flags = stored(
        occurrences.groupBy("name").agg(is_global_name.alias("everywhere"))
    )
    local_flags = name_parts.select("row", "name", F.lit(True).alias("here")).distinct()
    flagged = null_safe_join(
        look_up(occurrences, global_flags, ["name"], ["row"]),
        local_flags,
        ["row", "name"],
        "left",
    )
    return stored(flagged.filter("everywhere OR here").select("row", "name", "pool"))


def _split_on_mentions(texts: DataFrame) -> DataFrame:
    """Split each text into ``mentions`` and the ``gaps`` around them.

    Texts that contain names are also split at every candidate name.
    """
    structured_pattern = entities.STRUCTURED_ENTITY_PATTERN

    def apply_pattern(regex_fn) -> Column:
        return F.when(
            F.col("named"), regex_fn(f"{structured_pattern}|{entities.NAME_WORD}")
        ).otherwise(regex_fn(structured_pattern))

    mentions = apply_pattern(
        lambda pattern: F.regexp_extract_all("text", F.lit(pattern), 0)
    )
    gaps = apply_pattern(lambda pattern: F.split("text", pattern))
    return texts.select("row", "doc_id", mentions.alias("mentions"), gaps.alias("gaps"))


def _extract_mentions(split_texts: DataFrame, names: DataFrame) -> DataFrame:
    """Return each mention split into parts, with its entity's normalized ``value``.

    ``type`` is null for candidate words that are not names.
    """
    mention = F.col("mention")
    entity_type = F.col("type")
    position = F.col("place")
    mentions = split_texts.select(
        "*", F.posexplode("mentions").alias("place", "mention")
    )
    left_context = F.concat_ws(
        "", F.get("mentions", position - 1), F.get("gaps", position)
    ).alias("before")
    mentions = mentions.select(
        "row", "place", "mention", left_context, F.lower(mention).alias("name")
    )
    name_type = F.when(F.isnull("pool"), "surname").otherwise("given_name")
    classified = null_safe_join(
        mentions, names.withColumn("role", name_type), ["row", "name"], "left"
    ).withColumn(
        "type", F.coalesce(entities.classify_mention(mention, F.col("before")), "role")
    )
    normalized_value = (
        F.when(entity_type == "iban", F.replace(F.concat("start", "stem"), F.lit(" ")))
        .when(
            entity_type.isin(NUMERIC_ENTITY_TYPES), F.regexp_replace("stem", r"\D", "")
        )
        .when(entity_type == "secret", F.col("stem"))
        .when(entity_type == "ipv4", F.regexp_replace("stem", r"\b0+(?=\d)", ""))
        .otherwise(F.lower("stem"))
    )
    pool = F.when(entity_type == "given_name", F.col("pool")).alias("pool")
    parts = classified.select(
        "row", "place", "type", pool, *entities.split_mention(mention, entity_type)
    )
    return parts.withColumn("value", F.when(entity_type.isNotNull(), normalized_value))


def _unused_given_names(scanned: DataFrame) -> DataFrame:
    """Return the ``pool`` and ``value`` of each listed given name that appears in no text."""
    pools = entities.GIVEN_NAMES.items()
    pairs = [(" ".join(pool), name.lower()) for pool, names in pools for name in names]
    values_sql = ", ".join(f"('{pool}', '{name}')" for pool, name in pairs)
    given_names = scanned.sparkSession.sql(
        f"VALUES {values_sql} AS listed (pool, value)"
    )
    words = scanned.select(F.explode("words").alias("value"))
    used_names = null_safe_join(
        words, given_names, ["value"], "left_semi", len(pairs)
    ).distinct()
    return null_safe_join(given_names, used_names, ["value"], "left_anti", len(pairs))


def _assign_surrogates(
    distinct_entities: DataFrame, unused_names: DataFrame, key: bytes, stored: Spool
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct entity.

    Each pass generates more candidates per unassigned entity, up to ``CANDIDATES_PER_FORMAT``. An
    entity proposes its first available candidate, and collisions go to the smallest entity value.
    """
    assignments = [
        stored(_assign_unused_given_names(distinct_entities, unused_names, key))
    ]
    original_values = distinct_entities.select(
        "type", F.col("value").alias("surrogate")
    )
    pending = distinct_entities.withColumn("extra", F.lit(0))
    for attempt in range(MAX_PASSES):
        assigned = functools.reduce(DataFrame.unionByName, assignments)
        pending = stored(
            null_safe_join(
                pending,
                assignments[-1].select(*ENTITY_KEY_COLUMNS),
                ENTITY_KEY_COLUMNS,
                "left_anti",
            )
        )
        if pending.isEmpty():
            return assigned
        n_candidates = min(4**attempt, CANDIDATES_PER_FORMAT)
        reserved = original_values.unionByName(assigned.drop("value"))
        available = null_safe_join(
            _generate_candidates(pending, key, attempt, n_candidates),
            reserved,
            reserved.columns,
            "left_anti",
        )
        proposals = stored(
            available.groupBy(*ENTITY_KEY_COLUMNS).agg(
                F.min_by("surrogate", "draw").alias("surrogate")
            )
        )
        accepted = proposals.groupBy("type", "surrogate").agg(
            F.min("value").alias("value")
        )
        assignments.append(stored(accepted))
        if n_candidates == CANDIDATES_PER_FORMAT:
            extra_length = F.col("extra") + F.isnull("surrogate").cast("int")
            pending = null_safe_join(
                pending, proposals, ENTITY_KEY_COLUMNS, "left"
            ).withColumn("extra", extra_length)
            pending = pending.drop("surrogate")
    raise RuntimeError(
        "too few free values to give every entity a surrogate of its own"
    )


def _assign_unused_given_names(
    distinct_entities: DataFrame, unused_names: DataFrame, key: bytes
) -> DataFrame:
    """Match given names to unused names from the same pool, ranking both sides by HMAC."""
    order_by = [_hmac(key, F.col("value"))]
    max_pool_size = max(map(len, entities.GIVEN_NAMES.values()))
    originals = top_n_per_group(
        distinct_entities.dropna(subset="pool"), ["pool"], order_by, max_pool_size
    )
    surrogates = top_n_per_group(
        unused_names, ["pool"], order_by, max_pool_size
    ).withColumnRenamed("value", "surrogate")
    return null_safe_join(originals, surrogates, ["pool", "rank"]).select(
        *ENTITY_KEY_COLUMNS, "surrogate"
    )


def _hmac(key: bytes, message: Column) -> Column:
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = F.unhex(
            F.sha2(
                F.concat(F.lit(bytes(byte ^ pad for byte in padded_key)), digest), 256
            )
        )
    return digest


def _generate_candidates(
    pending: DataFrame, key: bytes, attempt: int, count: int
) -> DataFrame:
    """Generate ``count`` candidate ``surrogate`` values per entity, numbered by ``draw``."""
    entity_type, value = F.col("type"), F.col("value")

    def random_int(position: Column, upper_bound: Column | int) -> Column:
        return F.pmod(F.xxhash64("seed", "draw", position), upper_bound).cast("int")

    def sample_character(alphabet: Column, position: Column) -> Column:
        return F.substr(
            alphabet, random_int(position, F.length(alphabet)) + 1, F.lit(1)
        )

    seed = _hmac(key, F.concat_ws(":", F.lit(attempt), *ENTITY_KEY_COLUMNS))
    candidates = (
        pending.withColumns({"seed": seed, "alphabets": _replacement_alphabets()})
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(count))))
        .withColumn(
            "picked", F.array_join(F.transform("alphabets", sample_character), "")
        )
    )
    octets = [
        1 + random_int(F.lit(0), 223),
        *[random_int(F.lit(n), 255) for n in (1, 2, 3)],
    ]
    suffixes = [
        F.when(F.col("pool") == pool, suffix) for pool, suffix in GIVEN_ENDINGS.items()
    ]
    surrogate = (
        F.when(entity_type == "ipv4", F.concat_ws(".", *octets))
        .when(
            entity_type == "card",
            _with_check_digit(F.left(value, F.lit(1)), F.col("picked")),
        )
        .when(
            entity_type == "iban",
            _as_iban(F.left(value, F.lit(2)), F.substr("picked", F.lit(5))),
        )
        .otherwise(F.concat_ws("", "picked", *suffixes))
    )
    return candidates.select(
        *ENTITY_KEY_COLUMNS, "draw", surrogate.alias("surrogate")
    ).filter(~_is_ambiguous_surname())


def _replacement_alphabets() -> Column:
    """Return the replacement alphabet for each character of ``value`` and each ``extra`` character."""
    value = F.col("value")

    def map_to_alphabets(alphabets: dict[str, str]) -> Column:
        def get_alphabet(character: Column) -> Column:
            matches = [
                F.when(F.lower(character).rlike(pattern), alphabet)
                for pattern, alphabet in alphabets.items()
            ]
            return _match_case(character, F.coalesce(*matches, character))

        padding = F.repeat(F.regexp_extract(value, r".*([\p{L}\d])", 1), F.col("extra"))
        return F.transform(F.split(F.concat(value, padding), ""), get_alphabet)

    is_hex = F.col("type").isin("secret", "ipv6") & value.rlike("^[0-9a-fA-F:]+$")
    hex_alphabets = {r"\d": ALPHABETS[r"\d"], "[a-f]": "abcdef"}
    return F.when(is_hex, map_to_alphabets(hex_alphabets)).otherwise(
        map_to_alphabets(ALPHABETS)
    )


def _as_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with valid mod-97 check digits from a country code and an account number."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.concat(country, F.format_string("%02d", 98 - remainder), account)


def _with_check_digit(network: Column, digits: Column) -> Column:
    """Build a card number as long as ``digits``, with a ``network`` prefix and a Luhn check digit."""
    payload = F.concat(network, F.substr(digits, F.lit(3)))
    terms = F.transform(
        F.split(F.reverse(payload), ""),
        lambda digit, position: F.when(
            position % 2 == 0, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term.cast("int"))
    return F.concat(payload, F.pmod(-total, 10).cast("string"))


def _is_ambiguous_surname() -> Column:
    """Check whether a candidate surname could be parsed as a given name or as a stem plus suffix."""
    names_pattern = "|".join(entities.ALL_GIVEN_NAMES).lower()
    is_ambiguous = F.col("surrogate").rlike(
        f"(?:^(?:{names_pattern})|{entities.SURNAME_ENDINGS})$"
    )
    return (F.col("type") == "surname") & is_ambiguous


def _match_case(model: Column, character: Column) -> Column:
    return F.when(model != F.lower(model), F.upper(character)).otherwise(character)


def _interleave(first: Column, second: Column) -> Column:
    return F.array_join(
        F.zip_with(first, second, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _rewrite_texts(split_texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Format each surrogate with its mention's case and punctuation, then reassemble the texts."""
    entity_type = F.col("type")
    stem = F.col("stem")
    surrogate = F.col("surrogate")
    characters = F.split(
        F.substr(surrogate, F.when(entity_type == "iban", 3).otherwise(1)), ""
    )
    formatted = (
        F.when(entity_type.isNull(), stem)
        .when(
            entity_type.isin(NUMERIC_ENTITY_TYPES),
            _interleave(F.split(stem, r"[\dA-Z]"), characters),
        )
        .when(entity_type.isin("secret", "ipv4"), surrogate)
        .when(stem.rlike(r"^\p{Lu}+$"), F.upper(surrogate))
        .when(entity_type == "given_name", F.initcap(surrogate))
        .otherwise(
            F.array_join(F.zip_with(F.split(stem, ""), characters, _match_case), "")
        )
    )
    entity = F.struct(
        "type", F.concat("start", formatted, "end").alias("surrogate")
    ).alias("entity")
    sorted_parts = F.sort_array(F.collect_list(F.struct("place", entity)))["entity"]
    parts_by_row = mentions.groupBy("row").agg(sorted_parts.alias("parts"))
    text = _interleave(F.col("gaps"), F.col("parts.surrogate")).alias("text")
    replaced_entities = F.filter("parts", lambda part: part["type"].isNotNull()).alias(
        "entities"
    )
    return split_texts.join(parts_by_row.hint("shuffle_hash"), "row").select(
        "doc_id", text, replaced_entities
    )
