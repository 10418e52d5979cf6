"""Column expressions for agenda text: stripping, line flags, numbering and terms.

Every function here takes and returns Spark ``Column`` objects, so the work stays
inside the JVM and whole-stage code generation.  Patterns use Java regex syntax;
``rlike`` searches anywhere, so patterns that must match at the start carry ``^``.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line-shape patterns used for the 0/1 formatting flags of a layout line.
HAS_UPPER = r"\p{IsUppercase}"
HAS_LOWER = r"[\p{IsLowercase}\p{Lt}]"
NUMBER = r"^\d{1,3}\.?\s+"
SUBNUMBER = r"^\d+\.\d+\s+"
ROMAN = r"^(XC|XL|L?X{0,3})(IX|IV|V?I{0,3})\.\s+"
LETTER = r"^[(]?[A-Za-z][).]?\s+"
TIME = r"[aA|pP].?[mM]"

# Stricter variants, used only when a caller asks for strict flags: a time needs a
# digit before it, a Roman numeral must be non-empty and an enumerating letter
# needs its punctuation.
STRICT_ROMAN = r"^(?=[XLVI])(XC|XL|L?X{0,3})(IX|IV|V?I{0,3})\.\s+"
STRICT_LETTER = r"^(\([A-Za-z]\)|[A-Za-z][).])\s+"
STRICT_TIME = r"\d\s*[aApP]\.?[mM]\b"

# Numbering at the start of a section heading or an item heading (group 1).
SECTION_NO = r"^(\d+\.?(?=\s)|[(]?[A-Za-z][.)]?(?=\s)|(?:XC|XL|L?X{0,3})(?:IX|IV|V?I{0,3}))"
STRICT_SECTION_NO = r"^(\d+\.?(?=\s)|[(]?[A-Za-z][.)]?(?=\s)|(?=[XLVI])(?:XC|XL|L?X{0,3})(?:IX|IV|V?I{0,3})(?=[\s.]))"
ITEM_NO = r"^(\d+[.)]?|[(]?[A-Za-z][.)]?|\d+\.\d+|\d+\.[A-Za-z])\s"
LEAD_MARK = r"^\s?[.)]"
LEAD_STARS = r"^[*\s]+"

# White space: ASCII for byte-string text, Unicode for decoded page text.
ASCII_WS = r"[ \t\n\x0B\f\r]"
STRIP_ASCII = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"
STRIP_UNICODE = r"(?U)^[\s\x1C-\x1F]+|[\s\x1C-\x1F]+$"

# The usual 318-word English stop list used when forming line terms.
ENGLISH_STOP_WORDS = (
    "a about above across after afterwards again against all almost alone along already also "
    "although always am among amongst amoungst amount an and another any anyhow anyone anything "
    "anyway anywhere are around as at back be became because become becomes becoming been before "
    "beforehand behind being below beside besides between beyond bill both bottom but by call can "
    "cannot cant co con could couldnt cry de describe detail do done down due during each eg eight "
    "either eleven else elsewhere empty enough etc even ever every everyone everything everywhere "
    "except few fifteen fifty fill find fire first five for former formerly forty found four from "
    "front full further get give go had has hasnt have he hence her here hereafter hereby herein "
    "hereupon hers herself him himself his how however hundred i ie if in inc indeed interest into "
    "is it its itself keep last latter latterly least less ltd made many may me meanwhile might "
    "mill mine more moreover most mostly move much must my myself name namely neither never "
    "nevertheless next nine no nobody none noone nor not nothing now nowhere of off often on once "
    "one only onto or other others otherwise our ours ourselves out over own part per perhaps "
    "please put rather re same see seem seemed seeming seems serious several she should show side "
    "since sincere six sixty so some somehow someone something sometime sometimes somewhere still "
    "such system take ten than that the their them themselves then thence there thereafter thereby "
    "therefore therein thereupon these they thick thin third this those though three through "
    "throughout thru thus to together too top toward towards twelve twenty two un under until up "
    "upon us very via was we well were what whatever when whence whenever where whereafter whereas "
    "whereby wherein whereupon wherever whether which while whither who whoever whole whom whose "
    "why will with within without would yet you your yours yourself yourselves"
).split()

# Every letter that Unicode writes as an ASCII letter with accents, and that letter, pairwise in order.
_PLAIN = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])}
ACCENTED = "".join(c for c, plain in _PLAIN.items() if plain.isascii())
FOLDED = "".join(plain for plain in _PLAIN.values() if plain.isascii())


def strip_ascii(col: Column) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(col, STRIP_ASCII, "")


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, no-break spaces included."""
    return F.regexp_replace(col, STRIP_UNICODE, "")


def plain_wording(col: Column) -> Column:
    """Text for comparing wordings: lower case, stripped, each run of white space as one space."""
    return strip_unicode(F.regexp_replace(F.lower(col), r"(?U)\s+", " "))


def flag(col: Column, pattern: str) -> Column:
    """1 when ``pattern`` is found in ``col``, else 0 (null text gives 0)."""
    return F.coalesce(col.rlike(pattern).cast("int"), F.lit(0))


def uppercase_flag(col: Column) -> Column:
    """1 when the text has an upper-case letter and no lower- or title-case one."""
    return F.coalesce((col.rlike(HAS_UPPER) & ~col.rlike(HAS_LOWER)).cast("int"), F.lit(0))


def remove_first(col: Column, part: Column) -> Column:
    """Remove the first occurrence of ``part`` in ``col`` (no change when absent or empty)."""
    pos = F.instr(col, part)
    tail = F.substring(col, pos + F.length(part), F.lit(1 << 30))
    return (F.when((F.length(part) > 0) & (pos > 0), F.concat(F.substring(col, F.lit(1), pos - 1), tail))
            .otherwise(col))


def section_number(text: Column, strict: bool = False) -> Column:
    """Leading number, letter or Roman numeral of a section heading, else ''."""
    return F.coalesce(F.regexp_extract(text, STRICT_SECTION_NO if strict else SECTION_NO, 1), F.lit(""))


def section_name(text: Column, number: Column) -> Column:
    """Heading text less its number (once) and then one leading dot, stripped of ASCII
    white space; without a number the text is only stripped."""
    rest = F.regexp_replace(remove_first(text, number), r"^\.", "")
    return strip_ascii(F.when(number != "", rest).otherwise(text))


def unmarked(text: Column) -> Column:
    """Text less the stars and white space before it, in whatever order they stand."""
    return F.regexp_replace(text, LEAD_STARS, "")


def item_number(text: Column) -> Column:
    """Item number such as ``1.``, ``1)``, ``(a)``, ``4.1`` or ``4.a`` that opens the unmarked text, else ''."""
    return F.coalesce(F.regexp_extract(unmarked(text), ITEM_NO, 1), F.lit(""))


def item_text(text: Column, number: Column) -> Column:
    """Unmarked item heading text; a numbered one also loses its number and the dots and
    parentheses that follow it.  ASCII white space is stripped."""
    body = unmarked(text)
    after_number = F.regexp_replace(F.substr(body, F.length(number) + 1), r"^[.()]+", "")
    return strip_ascii(F.when(number != "", after_number).otherwise(body))


def portal_split(raw: Column, is_section: bool, strict: bool = False) -> tuple[Column, Column]:
    """Number and text of a portal heading or item.

    The text is stripped of Unicode white space; when a number is found every
    occurrence of it is removed (``strict`` removes only the leading one), then one
    leading ``.`` or ``)`` and the surrounding white space.
    """
    s = strip_unicode(raw)
    number = section_number(s) if is_section else item_number(s)
    removed = remove_first(s, number) if strict else F.replace(s, number, F.lit(""))
    cleaned = strip_unicode(F.regexp_replace(removed, LEAD_MARK, ""))
    return number, F.when(number != "", cleaned).otherwise(s)


def fold_ascii(col: Column) -> Column:
    """Lower-case, fold accented Latin letters to ASCII and drop other non-ASCII."""
    lowered = F.lower(col)
    return F.regexp_replace(F.translate(lowered, ACCENTED, FOLDED), r"[^\x00-\x7F]", "")


def line_terms(text: Column, stop_words: list[str] | None = None, max_n: int = 4) -> Column:
    """Distinct 1- to ``max_n``-word terms of a line.

    Tokens are runs of two or more word characters of the folded text, stop words
    are dropped first, and a term joins consecutive remaining tokens with one space.
    """
    stops = ENGLISH_STOP_WORDS if stop_words is None else stop_words
    tokens = F.regexp_extract_all(fold_ascii(text), F.lit(r"\b\w\w+\b"), 0)

    def grams(words: Column) -> Column:
        return F.array_distinct(F.flatten(F.array(*[
            F.when(F.size(words) >= n, F.transform(F.sequence(F.lit(1), F.size(words) - (n - 1)), gram_at(words, n)))
            .otherwise(F.array().cast("array<string>"))
            for n in range(1, max_n + 1)])))

    def gram_at(words: Column, n: int):
        # A one-argument lambda: Spark passes (element, index) to two-argument ones.
        return lambda i: F.array_join(F.slice(words, i, n), " ")

    # Bound as a lambda's argument, the words are found once a line and not anew for every term.
    return F.transform(F.array(F.filter(tokens, lambda t: ~t.isin(stops))), grams)[0]
