"""HTML character references, decoded by built-in expressions as a browser would."""

import html
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this number HTML reads some references as Windows-1252, and drops control characters.
FIRST_UNMAPPED_CODE_POINT = 0xA0
# No entity stands for either of these.
ITEM_END, KEY_END = "\x01", "\x02"


def decode_entities(text: Column) -> Column:
    """The text with its numeric and named references replaced; anything else stays as it is."""
    decoded = F.array_join(
        F.transform(F.split(text, "(?=&)"), _decode_leading_entity), ""
    )
    return F.when(text.contains("&"), decoded).otherwise(text)


def _lookup_entity(name: Column) -> Column:
    """Searches one text of all entities, which weighs far less on a plan than a map of them."""
    table = F.lit(
        "".join(ITEM_END + key + KEY_END + text for key, text in html5.items())
    )
    rest = F.split_part(
        table, F.concat(F.lit(ITEM_END), name, F.lit(KEY_END)), F.lit(2)
    )
    return F.get(F.array_remove(F.array(F.substring_index(rest, ITEM_END, 1)), ""), 0)


def _decode_leading_entity(piece: Column) -> Column:
    # The oldest names also count without their semicolon, the longest first.
    old = sorted(
        (name for name in html5 if not name.endswith(";")), key=len, reverse=True
    )
    names = [
        F.regexp_extract(piece, rf"\A&({form})", 1) for form in (r"\w+;", "|".join(old))
    ]
    readings = F.transform(
        F.array(*names),
        lambda name: F.concat(
            _lookup_entity(name), F.substr(piece, F.length(name) + 2)
        ),
    )
    after_number = F.regexp_replace(piece, r"\A&#([0-9]+|[xX][0-9a-fA-F]+);?", "")
    character = F.transform(F.array(_parse_code_point(piece)), _code_point_to_char)[0]
    return F.coalesce(
        F.concat(character, after_number), F.get(F.array_compact(readings), 0), piece
    )


def _parse_code_point(piece: Column) -> Column:
    """Eight digits are enough to tell that a number is beyond Unicode."""
    forms = {10: r"\A&#0*([0-9]{1,8})", 16: r"\A&#[xX]0*([0-9a-fA-F]{1,8})"}
    numbers = [
        F.conv(F.regexp_extract(piece, form, 1), base, 10)
        for base, form in forms.items()
    ]
    return F.coalesce(*numbers).cast("long")


def _code_point_to_char(number: Column) -> Column:
    low = ITEM_END.join(
        html.unescape(f"&#{point};") for point in range(FIRST_UNMAPPED_CODE_POINT)
    )
    marked = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(number), 8, "0")))
    return (
        F.when(
            number < FIRST_UNMAPPED_CODE_POINT, F.split(F.lit(low), ITEM_END)[number]
        )
        .when((number > 0x10FFFF) | number.between(0xD800, 0xDFFF), "�")
        .when(number.between(0xFDD0, 0xFDEF) | (number % 0x10000 >= 0xFFFE), "")
        .otherwise(F.decode(marked, "UTF-32"))
    )
