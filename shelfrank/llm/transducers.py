"""Text deobfuscation that tracks the source offsets of each output character."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Maps Cyrillic letters, Greek letters and Unicode punctuation to their ASCII look-alikes.
_HOMOGLYPH_MAP = {
    **dict(zip("аеорсухѕіјһԁԛԝӏ", "aeopcyxsijhdqwl")),
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "ABEKMHOPCTYXSIJ")),
    **dict(zip("αικνορυ", "aikvopu")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict.fromkeys("‐‑‒–—−", "-"),
    **dict.fromkeys("。｡", "."),
}
# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_AT_NAMES = "at|arobase|arroba"
_DOT_NAMES = "dot|punkt|point|punto"

# Matches everything except ASCII and accented Latin letters, which are not considered obfuscation.
_NON_LATIN_CHAR = re.compile(r"[^\x00-\x7F\xC0-\u024F]")
_SPELLED_DIGIT = re.compile(rf"\b(?:{'|'.join(_DIGITS)})\b", re.IGNORECASE)
_SPELLED_SIGN = re.compile(
    r"(?P<plus>[pP](?<!\w.)(?i:lus) ?)(?=[0-9])| (?<=[0-9] )(?i:dash|hyphen) (?=[0-9])"
)
_SPACED_DIGITS = re.compile(r"[0-9](?<![0-9].)(?:[ -][0-9](?![0-9]))+")
_BRACKETED = re.compile(
    rf"[(\[{{<] ?(?i:(?P<at>@|{_AT_NAMES})|\.|{_DOT_NAMES}) ?[)\]}}>] ?"
)
_SPACED_DOT = re.compile(rf"([ _])(?<=[A-Za-z0-9].)(?i:{_DOT_NAMES})\1(?=[A-Za-z0-9])")
_LABEL = r"[A-Za-z0-9-]{1,63}+"
_SPACED_AT = re.compile(
    rf"([ _])(?<=[A-Za-z0-9].)(?i:@|{_AT_NAMES})\1"
    rf"(?=(?:{_LABEL}(?:\.|(?P<disguised>[ _(\[{{<]{{1,3}}(?i:{_DOT_NAMES})[ _)\]}}>]{{1,3}}))){{1,16}}"
    r"[A-Za-z]{2,63}+(?![A-Za-z0-9._%+-]{0,64}@))"
)
_HANDLE = re.compile(r"[A-Za-z][._+0-9][A-Za-z0-9._+-]*$")


class NormalisedText:
    """Text normalised by a sequence of transducers, with an offset mapping back to the source."""

    def __init__(self, source: str, transducers: Iterable[Transducer]):
        self.text = source
        self._alignments: list[list[tuple[int, int, int, int]]] = []
        for transducer in transducers:
            if edits := list(transducer(self.text)):
                self._apply(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span corresponding to ``text[start:end]``."""
        for alignment in reversed(self._alignments):
            start = _source_span(alignment, start)[0]
            end = _source_span(alignment, end - 1)[1]
        return start, end

    def _apply(self, edits: list[Edit]) -> None:
        parts, alignment, cursor, shift = [], [], 0, 0
        for start, end, replacement in edits:
            parts += [self.text[cursor:start], replacement]
            alignment.append(
                (start + shift, start + shift + len(replacement), start, end)
            )
            cursor = end
            shift = shift + len(replacement) - (end - start)
        self.text = "".join([*parts, self.text[cursor:]])
        self._alignments.append(alignment)


def _source_span(
    alignment: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Map an output character to its input span, given (output start, end, input start, end) for each edit."""
    index = bisect_right(alignment, position, key=itemgetter(0))
    _, output_end, start, end = alignment[index - 1] if index else (0, 0, 0, 0)
    if position < output_end:
        return start, end
    return end + position - output_end, end + position - output_end + 1


def homoglyphs(text: str) -> Iterator[Edit]:
    """Replace homoglyphs, full-width and styled characters with ASCII, and remove invisible characters."""
    for match in _NON_LATIN_CHAR.finditer(text):
        character = match[0]
        if unicodedata.category(character) == "Cf":
            replacement = ""
        elif character.isdecimal():
            replacement = str(int(character))
        else:
            replacement = _HOMOGLYPH_MAP.get(character) or unicodedata.normalize(
                "NFKC", character
            )
        if replacement.isascii():
            yield *match.span(), replacement


def spelled_digits(text: str) -> Iterator[Edit]:
    for match in _SPELLED_DIGIT.finditer(text):
        if digit := _DIGITS.get(match[0].lower()):
            yield *match.span(), digit


def spelled_signs(text: str) -> Iterator[Edit]:
    """Replace ``plus`` before a digit with ``+``, and ``dash`` or ``hyphen`` between digits with ``-``."""
    return (
        (*match.span(), "+" if match["plus"] else "-")
        for match in _SPELLED_SIGN.finditer(text)
    )


def spaced_digits(text: str) -> Iterator[Edit]:
    """Remove the separators between single digits: ``1 9 2`` becomes ``192``."""
    for match in _SPACED_DIGITS.finditer(text):
        yield from (
            (offset, offset + 1, "")
            for offset in range(match.start() + 1, match.end(), 2)
        )


def spaced_at(text: str) -> Iterator[Edit]:
    """Normalise a standalone ``@`` or ``at`` before a domain. The ambiguous word needs a handle-like prefix or a spelled-out dot."""
    for match in _SPACED_AT.finditer(text):
        if (
            "@" in match[0]
            or match["disguised"]
            or _HANDLE.search(text, max(0, match.start() - 64), match.start())
        ):
            yield *match.span(), "@"


def bracketed_signs(text: str) -> Iterator[Edit]:
    """Replace ``[at]``, ``(dot)`` and similar forms, including the surrounding spaces, with ``@`` or ``.``."""
    cursor = 0
    for match in _BRACKETED.finditer(text):
        has_leading_space = match.start() > cursor and text[match.start() - 1] == " "
        cursor = match.end()
        yield match.start() - has_leading_space, cursor, "@" if match["at"] else "."


def spaced_dots(text: str) -> Iterator[Edit]:
    """Replace a standalone ``dot`` between two words with ``.``."""
    return ((*match.span(), ".") for match in _SPACED_DOT.finditer(text))


DEOBFUSCATION: tuple[Transducer, ...] = (
    homoglyphs,
    spelled_digits,
    spelled_signs,
    spaced_digits,
    spaced_at,
    bracketed_signs,
    spaced_dots,
)
