"""Text normalization and word splitting applied before WordPiece tokenization."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sheafcast.llm.words import Words, split_words

# Character classes: control characters other than tabs and newlines, non-ASCII whitespace, ASCII symbols
# plus Unicode punctuation, and the CJK ideograph blocks.
_UNPRINTABLE_PATTERN = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x9f\x{fffd}\p{Cf}\p{Co}]"
_UNICODE_SPACE_PATTERN = r"[^ \PZ]|\x85"
_PUNCTUATION_PATTERN = r"[[:punct:]\pP]"
_IDEOGRAPH_PATTERN = (
    r"[\x{3400}-\x{4dbf}\x{4e00}-\x{9fff}\x{f900}-\x{faff}"
    r"\x{20000}-\x{2a6df}\x{2a700}-\x{2b81f}\x{2b920}-\x{2ceaf}\x{2f800}-\x{2fa1f}]"
)


@dataclass(frozen=True)
class Pretokenizer:
    """Pre-tokenization options. The defaults split on ASCII whitespace with no normalization or word length limit."""

    drop_unprintable: bool = False
    split_ideographs: bool = False
    strip_accents: bool = False
    lower_case: bool = False
    split_punctuation: bool = False
    max_word_chars: int | None = None

    @classmethod
    def declared_by(cls, tokenizer_config: dict) -> "Pretokenizer":
        """Build from a tokenizer config. Unsupported step types are rejected because token counts would be wrong."""
        normalizer, pre_tokenizer = (
            tokenizer_config.get(step) or {} for step in ("normalizer", "pre_tokenizer")
        )
        for step, supported_type in (
            (normalizer, "BertNormalizer"),
            (pre_tokenizer, "BertPreTokenizer"),
        ):
            if step and step["type"] != supported_type:
                raise ValueError(
                    f"The tokenizer has a step of type {step['type']}; only {supported_type} is supported there."
                )
        lower_case = normalizer.get("lowercase", False)
        strip_accents = normalizer.get("strip_accents")
        return cls(
            drop_unprintable=normalizer.get("clean_text", False),
            split_ideographs=normalizer.get("handle_chinese_chars", False),
            strip_accents=lower_case if strip_accents is None else strip_accents,
            lower_case=lower_case,
            split_punctuation=bool(pre_tokenizer),
            max_word_chars=tokenizer_config["model"].get("max_input_chars_per_word"),
        )

    def words(self, texts: pa.Array) -> Words:
        """Normalize complete texts and split them into words."""
        if self.drop_unprintable:
            texts = pc.replace_substring_regex(texts, _UNPRINTABLE_PATTERN, "")
        if self.split_ideographs:
            texts = pc.replace_substring_regex(texts, _IDEOGRAPH_PATTERN, r" \0 ")
        if self.strip_accents:
            texts = pc.replace_substring_regex(
                pc.utf8_normalize(texts, "NFD"), r"\p{Mn}", ""
            )
        if self.lower_case:
            # The dotted capital I is the only letter that lowercases to two characters.
            texts = pc.utf8_lower(pc.replace_substring(texts, "İ", "İ".lower()))
        if self.split_punctuation:
            texts = pc.replace_substring_regex(texts, _UNICODE_SPACE_PATTERN, " ")
            texts = pc.replace_substring_regex(texts, _PUNCTUATION_PATTERN, r" \0 ")
        return split_words(texts)

    def overlong(self, words: Words) -> np.ndarray:
        """Return the indices of words longer than ``max_word_chars``, which are not split into subwords."""
        if self.max_word_chars is None:
            return np.empty(0, int)
        candidate_indices = np.flatnonzero(words.lengths > self.max_word_chars)
        starts, ends = words.character_spans(candidate_indices, candidate_indices)
        return candidate_indices[ends - starts > self.max_word_chars]
