"""Tokenize texts into templates: words, with typed placeholders for the values that can vary in a question."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from hallwatch.llm.arrays import (
    concat_with_offsets,
    hash_spans,
    lengths_to_segment_ids,
    text_bytes,
)

WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)

# English words by token kind. Entries under WORD are never treated as names, even when capitalized.
_VOCABULARY = {
    NUMBER: "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million "
    "billion dozen",
    UNIT: "mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers "
    "kilometre kilometres inch inches foot feet ft yard yards mile miles mph kph mg g kg gram grams kilogram "
    "kilograms ton tons ounce ounces oz pound pounds lb lbs ml l liter liters litre litres cup cups gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars "
    "euro euros rupee rupees yen percent degree degrees watt watts volt volts joule joules",
    PRONOUN: "he him his himself she her hers herself",
    WORD: "a after all an and are as at before but by calculate can did do does each every find for from given how "
    "i if in is it let of on so suppose that the then there these they this to was we what when where which while "
    "who why with you",
}

_SEPARATOR, _LETTER, _DIGIT, _IDEOGRAPH = range(4)


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts: the text index, hash and kind of each token."""

    text: np.ndarray
    value: np.ndarray
    kind: np.ndarray


class TemplateTokenizer:
    """Splits texts into runs of letters, runs of digits and single ideographs, ignoring case and punctuation."""

    def __init__(self):
        # Classify every UTF-16 code unit. Surrogates, which encode rare letters and emoji, count as separators.
        codes = np.arange(1 << 16, dtype=np.uint32)
        characters = (
            np.where(codes >> 11 == 0xD800 >> 11, 0, codes).astype(np.uint32).view("U1")
        )
        is_letter = np.strings.isalpha(characters)
        is_digit = np.strings.isdigit(characters)
        is_ideograph = is_letter & (codes >= 0x3040) & (codes < 0xA000)
        self._class = np.select(
            [is_ideograph, is_letter, is_digit], [_IDEOGRAPH, _LETTER, _DIGIT]
        ).astype(np.uint8)
        self._is_capital = np.strings.isupper(characters)
        self._lower = codes.astype(np.uint16)
        self._lower[self._is_capital] = [
            ord(char.lower()[0]) for char in characters[self._is_capital]
        ]
        vocab_tokens = self._split(pa.array(_VOCABULARY.values()))[0]
        self._listed = pd.Index(vocab_tokens.value)
        self._listed_kind = np.array(list(_VOCABULARY), np.uint8)[vocab_tokens.text]

    def read(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Return the literal tokens and the template tokens of the texts.

        Capitalized words are treated as names. A multi-token number or name, such as ``1,250.5`` or ``Mary Ann``,
        is merged into a single placeholder.
        """
        tokens, starts, stops = self._split(texts)
        vocab_index = self._listed.get_indexer(tokens.value)
        kind = np.where(vocab_index < 0, tokens.kind, self._listed_kind[vocab_index])
        is_continuation = (
            (kind[1:] == kind[:-1])
            & (kind[1:] != WORD)
            & (starts[1:] - stops[:-1] <= 1)
        )
        run_starts = np.flatnonzero(np.append(True, ~is_continuation)[: len(kind)])
        template = Tokens(
            tokens.text[run_starts],
            np.add.reduceat(tokens.value, run_starts),
            kind[run_starts],
        )
        return tokens._replace(kind=np.zeros_like(kind)), template

    def _split(self, texts: pa.Array) -> tuple[Tokens, np.ndarray, np.ndarray]:
        """Return tokens, with kinds inferred from their characters, and their start and stop offsets."""
        encoded = [
            text.decode(errors="replace").encode("utf-16-le")
            for text in text_bytes(texts)
        ]
        data, offsets = concat_with_offsets([*encoded, b""], "  ".encode("utf-16-le"))
        codes = np.frombuffer(data, "<u2").astype(np.intp)
        classes = self._class[codes]
        boundaries = (
            np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _IDEOGRAPH))
            + 1
        )
        start_indices = np.flatnonzero(classes[boundaries] != _SEPARATOR)
        starts = boundaries[start_indices]
        stops = boundaries[start_indices + 1]
        is_name = self._is_capital[codes[starts]] & ~self._is_capital[codes[starts + 1]]
        kind = (classes[starts] == _DIGIT) * np.uint8(NUMBER) + is_name * np.uint8(NAME)
        hashes = hash_spans(
            self._lower[codes].tobytes(), 2 * starts, 2 * (stops - starts)
        )
        return (
            Tokens(
                lengths_to_segment_ids(np.diff(starts.searchsorted(offsets // 2))),
                hashes,
                kind,
            ),
            starts,
            stops,
        )
