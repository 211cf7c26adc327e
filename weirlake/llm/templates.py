"""Tokenize batches of text into templates made of literal words and typed slots for question parameters."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from weirlake.llm.batches import CodePointBuffer
from weirlake.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)

# Spelled-out English numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, speed, money and proportion. _UNIT_WORDS also match with a plural "s".
_UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound lb milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee peso degree
"""
_UNIT_FORMS = "mm cm m km inch inches foot feet ft mg g kg oz ml l sec min h hr mph kph yen $ € £ ¥ percent % °"
# Pronouns are slots because they can change when a name is substituted.
_PRONOUNS = "he him his himself she her hers herself they them their theirs themselves"
# Common sentence-initial words, which are not treated as names even when capitalized.
_SENTENCE_STARTERS = """
    a after all an and as at before but by calculate compute do does each every find for from given how if in is it
    let on solve suppose that the then there these this to we what when where which while who why with you
"""

_OTHER, _LETTER, _DIGIT, _SIGN = range(4)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class TemplateBatch:
    """Concatenated tokens for a batch of texts. Token hashes ignore case, whitespace and punctuation."""

    def __init__(self, texts: Sequence[str]):
        characters = CodePointBuffer(
            [unicodedata.normalize("NFKC", text).replace("ß", "ss") for text in texts]
        )
        classes = _character_classes(characters)
        in_token = classes != _OTHER
        is_boundary = (classes != np.roll(classes, 1)) | (classes == _SIGN)
        starts = np.flatnonzero(in_token & is_boundary)
        lengths = np.flatnonzero(in_token & np.roll(is_boundary, -1)) + 1 - starts
        vocabulary, word_ids = RaggedArray(
            characters.folded()[in_token], lengths_to_offsets(lengths)
        ).distinct()
        hashes = _hash_words(vocabulary)
        kinds = _lookup_token_kinds(hashes)[word_ids]
        is_upper = characters.mapped(str.isupper, bool)
        is_capitalized = is_upper[starts] & ~is_upper[starts + 1] & (lengths > 1)
        kinds[
            is_capitalized
            & (kinds == WORD)
            & ~_is_in_word_list(hashes, _SENTENCE_STARTERS.split())[word_ids]
        ] = NAME
        kinds[classes[starts] == _DIGIT] = NUMBER

        self.offsets = np.searchsorted(starts, characters.offsets)
        self.values = hashes[word_ids]
        self.kinds = kinds
        self._slots = np.flatnonzero(kinds)

    def windows(self, width: int, canonical: bool) -> np.ndarray:
        """Hash each sliding window of `width` tokens. If `canonical`, replace slots with typed placeholders first."""
        tokens = self.values
        if canonical:
            tokens = tokens.copy()
            tokens[self._slots] = _splitmix64_finalize(
                self.kinds[self._slots].astype(np.uint64)
            )
        hashes = np.zeros(max(len(tokens) - width + 1, 0), np.uint64)
        for offset in range(width):
            hashes += tokens[offset : offset + len(hashes)]
            hashes *= _GOLDEN_GAMMA
        return hashes

    def slots(self, starts: np.ndarray, width: int) -> RaggedArray:
        """Return the token indices of the slots in each window."""
        first_slots = np.searchsorted(self._slots, starts)
        counts = np.searchsorted(self._slots, starts + width) - first_slots
        return RaggedArray(
            self._slots[concat_ranges(first_slots, counts)], lengths_to_offsets(counts)
        )


def _character_classes(characters: CodePointBuffer) -> np.ndarray:
    """Classify all characters, treating a period or comma between two digits as part of the number."""
    classes = characters.mapped(_character_class, np.uint8)
    after_digit = np.flatnonzero(classes[:-2] == _DIGIT) + 1
    is_separator = (classes[after_digit + 1] == _DIGIT) & np.isin(
        characters.codes[after_digit], [ord("."), ord(",")]
    )
    classes[after_digit[is_separator]] = _DIGIT
    return classes


def _character_class(character: str) -> int:
    """Classify a character. Unit symbols and wide letters (scripts written without spaces) are standalone tokens."""
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _SIGN if unicodedata.east_asian_width(character) == "W" else _LETTER
    if category[0] == "N":
        return _DIGIT
    return _SIGN if category == "Sc" or character in "%°" else _OTHER


def _lookup_token_kinds(hashes: np.ndarray) -> np.ndarray:
    units = [
        *_UNIT_FORMS.split(),
        *(word + suffix for word in _UNIT_WORDS.split() for suffix in ("", "s")),
    ]
    kinds = np.full(len(hashes), WORD, np.int8)
    for kind, words in (
        (NUMBER, _NUMBER_WORDS.split()),
        (UNIT, units),
        (PRONOUN, _PRONOUNS.split()),
    ):
        kinds[_is_in_word_list(hashes, words)] = kind
    return kinds


def _is_in_word_list(hashes: np.ndarray, words: list[str]) -> np.ndarray:
    sorted_hashes = np.sort(_hash_words(RaggedArray.of_strings(words)))
    return (
        sorted_hashes.take(np.searchsorted(sorted_hashes, hashes), mode="clip")
        == hashes
    )


def _hash_words(words: RaggedArray) -> np.ndarray:
    positional_codes = (concat_ranges(1, words.lengths) << 21 | words.values).view(
        np.uint64
    )
    return _splitmix64_finalize(
        np.add.reduceat(_splitmix64_finalize(positional_codes), words.offsets[:-1])
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
