"""Regex patterns and word lists for detecting personally identifiable information (PII)."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amanda Ana Angela Anna Anne Barbara Camille Carmen Catherine Chloé Claire Claudia
        Elena Elizabeth Emily Emma Fatima Hannah Helen Helga Isabel Jane Jennifer Jessica Julia
        Karen Katrin Laura Linda Lisa Lucía Margaret Maria María Marie Mary Michelle Monika Nancy
        Nathalie Olivia Patricia Priya Rachel Rebecca Sabine Sandra Sarah Sofia Sophie Susan Ursula
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Alejandro Alexander Andreas Andrew Anthony Antoine Antonio Bob Brian Carlos Charles
        Christopher Daniel David Diego Edward Eric François George Hans Henry Jacques James Jason
        Javier John José Joseph Juan Jürgen Kevin Klaus Luis Lukas Manuel Matthew Michael Michel
        Miguel Mohammed Nicolas Patrick Paul Peter Philippe Pierre Rahul Richard Robert Samuel
        Stefan Stephen Steven Thomas William Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Άννα Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
    ("Arabic", "female"): "خديجة زينب سلمى عائشة فاطمة ليلى مريم".split(),
    ("Arabic", "male"): "أحمد إبراهيم حسين خالد علي محمد محمود مصطفى يوسف".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
# Honorifics that precede a name, keyed by the gender they imply.
TITLES = {
    "female": "Mrs Ms Miss Frau Mme Mlle Sra Señora госпожа κυρία".split(),
    "male": "Mr Herr Sr Señor господин κύριος".split(),
    None: ["Dr", "Prof"],
}
# Common surnames that precede the given name.
LEADING_SURNAMES = "Chen Huang Li Liu Nguyen Wang Wu Zhang Zhao Zhou".split()
# Common Chinese surnames, and common characters in female and male given names.
HAN_SURNAMES = "王李张刘陈杨赵吴孙郭"
HAN_FEMALE = "芳娜敏静丽艳娟秀英霞"
HAN_MALE = "伟强磊军勇杰涛明刚辉"
# Particles within a name, and capitalised stopwords that may follow a name but are not part of it.
SURNAME_PARTICLES = "al bin da de del der di du la le van von".split()
NAME_STOPWORDS = """
    An And As At But For From He Her His How If In Is It Its Of On Our Please She Thanks That The
    Then There These They This Those To Was We What When Where Who Why With You Your
""".split()
# Gender-specific surname suffixes.
SURNAME_ENDINGS = (
    "(?iu:ski|ska|ová|dóttir|ова|ов|ева|ев|ина|ин|ская|ский|ος|ου|ης|η|ας)"
)
# One- and two-digit international calling codes are listed; all others have three digits.
CALLING_CODE = (
    r"[+](?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
)

OPENING = r"(?<![\p{L}\p{N}])"
CLOSING = r"(?![\p{L}\p{N}])"
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
HEXTET = "[0-9a-fA-F]{1,4}+"
DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}+"
KEY_PREFIXES = "AKIA|gh[pousr]_|sk-|xox[abp]-"
SECRET_NAMES = "token|secret|password|passwd|api[_-]?key|access[_-]?key"
# A long number after one of these keywords is not treated as a card number.
NON_PII_NUMBER_KEYWORDS = "order|invoice|tracking|serial|reference"


class EntityType(NamedTuple):
    """An entity type's detection regex, and the non-identifying prefix and suffix to preserve."""

    pattern: str
    kept_start: str = ""
    kept_end: str = ""


def _any_of(alternatives: list[str]) -> str:
    return f"(?:{'|'.join(alternatives)})"


# If several patterns match at the same position, the first takes precedence.
STRUCTURED_ENTITY_TYPES = {
    "email": EntityType(
        rf"[\p{{L}}\p{{N}}][\p{{L}}\p{{N}}._%+-]{{0,253}}+@{DOMAIN_LABEL}(?:[.]{DOMAIN_LABEL}){{1,8}}",
        kept_end=r"[.][^.]+",
    ),
    "secret": EntityType(
        rf"""(?<=[:=] ?["']?)(?<=(?i:{SECRET_NAMES})["']? ?[:=] ?["']?)"""
        r"[A-Za-z0-9][\w+/!@#$%^*~-]{7,}+"
        rf"|(?:{KEY_PREFIXES})[A-Za-z0-9][\w-]{{15,}}+",
        kept_start=KEY_PREFIXES,
        kept_end=r"[!@#$%^*~]+",
    ),
    "iban": EntityType(
        r"[A-Z]{2}\d\d(?=[A-Z ]{0,6}+\d\d)(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
        "[A-Z]{2}",
    ),
    # Skip Luhn validation, because a mistyped card number can still identify the card.
    "card": EntityType(
        rf"(?=\d{{4}})(?<!(?i:(?:{NON_PII_NUMBER_KEYWORDS})(?: number| no[.]?| id)?(?: is)?)[ :#]{{1,3}})"
        r"(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})"
    ),
    "ipv4": EntityType(rf"(?<!\d[.])(?:{OCTET}[.]){{3}}{OCTET}(?![.]\d)"),
    "ipv6": EntityType(
        rf"(?:{HEXTET}:){{7}}{HEXTET}"
        rf"|(?=[\da-fA-F]{{3}}\d:)(?:{HEXTET}:){{1,6}}(?::{HEXTET}){{1,6}}"
    ),
    "national_id": EntityType(r"\d{3}-\d\d-\d{4}"),
    "phone": EntityType(
        r"(?:[+]1[ .-]?)?(?:[(]\d{3}[)] ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|[+](?=(?:[ .()-]{0,2}\d){8})\d{1,3}[ .-]?(?:[(]\d{1,4}[)][ .-]?)?\d{1,4}"
        r"(?:[ .-]?\d{2,4}){1,4}",
        kept_start=CALLING_CODE,
    ),
}
# Chinese text has no spaces, so names are matched without word boundaries.
HAN_NAME = f"[{HAN_SURNAMES}][{HAN_FEMALE}{HAN_MALE}]{{1,2}}"
STRUCTURED_ENTITY_PATTERN = f"{OPENING}{_any_of([spec.pattern for spec in STRUCTURED_ENTITY_TYPES.values()])}{CLOSING}"
STRUCTURED_ENTITY_PATTERN += f"|{HAN_NAME}"

ARABIC_GIVEN = _any_of(GIVEN_NAMES["Arabic", "female"] + GIVEN_NAMES["Arabic", "male"])
ARABIC_WORD = rf"(?=\p{{InArabic}})(?:{ARABIC_GIVEN}|ال\p{{L}}{{2,40}}+){CLOSING}"
CAPITALISED = r"(?:Ma?c|O')?\p{Lu}\p{Ll}{1,40}+(?:-\p{Lu}\p{Ll}{1,40}+)?"
UPPER_CASE = r"\p{Lu}{2,40}+"
# A word that may be part of a name.
NAME_WORD = f"{OPENING}(?:{CAPITALISED}|{UPPER_CASE}|{ARABIC_WORD}){CLOSING}"
TITLE = rf"{_any_of([title for titles in TITLES.values() for title in titles])}[.]? "

_GIVEN_NAME = _any_of([name for name in ALL_GIVEN_NAMES if name.istitle()])
_INITIALS_AND_PARTICLES = (
    rf"(?:\p{{Lu}}[.] ){{0,2}}(?:{_any_of(SURNAME_PARTICLES)} ){{0,2}}"
)
_NOT_TITLE_OR_STOPWORD = f"(?!{TITLE}|(?i:{_any_of(NAME_STOPWORDS)}){CLOSING})"
_NAME_PART = f"{_INITIALS_AND_PARTICLES}{_NOT_TITLE_OR_STOPWORD}{CAPITALISED}{CLOSING}"
# A name with optional leading titles. The lookahead skips the long alternations for most words.
PERSON = (
    rf"{OPENING}(?:(?=[\p{{Lu}}гκ]\p{{L}}++[.]? (?:\p{{Ll}}{{2,3}} ){{0,2}}\p{{Lu}})(?:"
    rf"(?:(?:{TITLE}){{1,3}}+|{_GIVEN_NAME} |{_any_of(LEADING_SURNAMES)} (?=\p{{Lu}}))"
    rf"(?:{_GIVEN_NAME} ){{0,2}}{_NAME_PART}(?: {_NAME_PART})?"
    rf"|(?=\p{{Lu}}++ )(?iu:{_GIVEN_NAME}) {_INITIALS_AND_PARTICLES}{_NOT_TITLE_OR_STOPWORD}{UPPER_CASE}{CLOSING})"
    rf"|(?=\p{{InArabic}}){ARABIC_GIVEN}(?:(?: بن| بنت)? {ARABIC_WORD}){{1,3}})"
)


def extract_name_candidates(text: Column) -> Column:
    """Extract and lowercase the words that may be part of a name."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(NAME_WORD), 0), lambda word: F.lower(word)
    )


def split_person_name(person: Column) -> Column:
    """Split a ``PERSON`` match into (``name``, ``gender``) structs.

    The gender is inferred from the title and set only on the first word of a multi-word name.
    """
    words = extract_name_candidates(F.regexp_replace(person, f"^(?:{TITLE})+", ""))
    title_genders = [
        F.when(person.rlike(f"{OPENING}{_any_of(titles)}[.]? "), gender)
        for gender, titles in TITLES.items()
        if gender
    ]
    genders = F.array(F.when(F.size(words) > 1, F.coalesce(*title_genders)))
    return F.arrays_zip(words.alias("name"), genders.alias("gender"))


def name_pool(name: Column, gender: Column) -> Column:
    """Look up a given name's script and gender in ``GIVEN_NAMES``.

    Unlisted names fall back to the detected script and ``gender``, or null if either is unknown.
    """
    pairs = [
        f"{n.lower()}:{' '.join(pool)}"
        for pool, names in GIVEN_NAMES.items()
        for n in names
    ]
    scripts = dict.fromkeys(script for script, _ in GIVEN_NAMES)
    script = F.coalesce(
        *[F.when(name.rlike(rf"^\p{{Is{script}}}"), script) for script in scripts]
    )
    known_pool = F.try_element_at(F.str_to_map(F.lit(",".join(pairs))), name)
    return F.coalesce(known_pool, F.concat(script, F.lit(" "), gender))


def classify_mention(mention: Column, left_context: Column) -> Column:
    """Return a mention's entity type from its format and left context, or null for a plain word."""
    patterns = {
        name: spec.pattern for name, spec in STRUCTURED_ENTITY_TYPES.items()
    } | {"full_name": HAN_NAME}
    type_matches = [
        F.when(mention.rlike(f"^(?:{pattern})$"), name)
        for name, pattern in patterns.items()
    ]
    is_secret_in_context = F.concat(F.right(left_context, F.lit(16)), mention).rlike(
        f"(?:{patterns['secret']})$"
    )
    return F.coalesce(
        *type_matches,
        F.when(is_secret_in_context | ~mention.rlike(f"^{NAME_WORD}$"), "secret"),
    )


def split_mention(mention: Column, entity_type: Column) -> list[Column]:
    """Split a mention into its identifying ``stem`` and the ``start`` and ``end`` to preserve."""
    specs = {
        **STRUCTURED_ENTITY_TYPES,
        "surname": EntityType(NAME_WORD, kept_end=SURNAME_ENDINGS),
    }
    patterns = {
        name: f"^({prefix}|)(..+?)({suffix}|)$"
        for name, (_, prefix, suffix) in specs.items()
    }

    def extract_group(group: int) -> Column:
        cases = [
            F.when(entity_type == n, F.regexp_extract(mention, patterns[n], group))
            for n in patterns
        ]
        return F.coalesce(*cases, mention if group == 2 else F.lit(""))

    return [
        extract_group(group).alias(name)
        for group, name in enumerate(["start", "stem", "end"], 1)
    ]
