"""Text cleanup, HTML markup and crosstab cell splitting as column
expressions (no Python UDFs)."""

from __future__ import annotations

import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named HTML entities of the Latin-1 letters (U+00C0 to U+00FF without the
# multiplication and division signs), taken from the HTML standard's table.
LATIN1_LETTER_ENTITIES = {
    name: chr(cp)
    for name, cp in sorted(html.entities.name2codepoint.items(), key=lambda kv: (kv[1], kv[0]))
    if 0xC0 <= cp <= 0xFF and cp not in (0xD7, 0xF7)
}

# Every character that Unicode (and Python's str.strip) treats as white space.
WHITESPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())

# Stands in for a ';' inside double quotes while a line is split.
_PROTECTED = "\ue000"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.btrim(c, F.lit(WHITESPACE))


def unquote(c: Column) -> Column:
    """Remove one pair of enclosing double quotes."""
    return F.when(
        (F.length(c) >= 2) & c.startswith('"') & c.endswith('"'),
        F.substring(c, F.lit(2), F.length(c) - 2),
    ).otherwise(c)


def clean_cell(c: Column) -> Column:
    """Trim, drop one pair of enclosing quotes, trim again."""
    # Most cells have neither a quote nor white space at their ends.
    smooth = F.btrim(c, F.lit('"' + WHITESPACE)) == c
    return F.when(smooth, c).otherwise(strip(unquote(strip(c))))


def strip_tags(c: Column) -> Column:
    """Remove every ``<...>`` tag."""
    return F.regexp_replace(c, r"<[^>]*>", "")


def _decode_numeric(c: Column) -> Column:
    parts = F.split(c, "&#", -1)

    def piece(p: Column) -> Column:
        digits = F.regexp_extract(p, r"^([0-9]{1,7});", 1)
        cp = digits.cast("bigint")
        valid = (digits != "") & (cp >= 1) & (cp <= 0x10FFFF) & ~((cp >= 0xD800) & (cp <= 0xDFFF))
        char = F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")
        return F.when(valid, F.concat(char, F.substring(p, F.length(digits) + 2, F.length(p)))).otherwise(
            F.concat(F.lit("&#"), p)
        )

    rest = F.slice(parts, 2, F.size(parts) - 1)
    return F.concat(F.element_at(parts, 1), F.array_join(F.transform(rest, piece), ""))


def _decode_named(c: Column) -> Column:
    parts = F.split(c, "&", -1)
    letters = F.create_map(*[F.lit(x) for pair in LATIN1_LETTER_ENTITIES.items() for x in pair])

    def piece(p: Column) -> Column:
        name = F.regexp_extract(p, r"^([A-Za-z]+);", 1)
        rest = F.substring(p, F.length(name) + 2, F.length(p))
        return F.coalesce(F.concat(F.try_element_at(letters, name), rest), F.concat(F.lit("&"), p))

    rest = F.slice(parts, 2, F.size(parts) - 1)
    return F.concat(F.element_at(parts, 1), F.array_join(F.transform(rest, piece), ""))


def decode_entities(c: Column) -> Column:
    """Decode ``&nbsp;`` (to a space), ``&lt; &gt; &quot;``, ``&#NNN;``, the
    Latin-1 letter entities, and ``&amp;`` last (so ``&amp;lt;`` stays
    ``&lt;``)."""
    out = F.replace(c, F.lit("&nbsp;"), F.lit(" "))
    out = F.replace(out, F.lit("&lt;"), F.lit("<"))
    out = F.replace(out, F.lit("&gt;"), F.lit(">"))
    out = F.replace(out, F.lit("&quot;"), F.lit('"'))
    out = F.when(out.contains("&#"), _decode_numeric(out)).otherwise(out)
    out = F.when(out.contains("&"), _decode_named(out)).otherwise(out)
    return F.replace(out, F.lit("&amp;"), F.lit("&"))


def split_cells(line: Column) -> Column:
    """Split a ``;`` line into cleaned cells; a ``;`` inside double quotes
    does not split.  Quoted segments are the odd pieces between quotes."""
    pieces = F.split(line, '"', -1)
    guarded = F.array_join(
        F.transform(pieces, lambda p, i: F.when(i % 2 == 1, F.replace(p, F.lit(";"), F.lit(_PROTECTED))).otherwise(p)),
        '"',
    )
    quoted = F.transform(F.split(guarded, ";", -1), lambda c: F.replace(c, F.lit(_PROTECTED), F.lit(";")))
    return F.transform(F.when(line.contains('"'), quoted).otherwise(F.split(line, ";", -1)), clean_cell)


def ascii_lower(c: Column) -> Column:
    """Map A-Z to a-z and leave every other character as it is."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
