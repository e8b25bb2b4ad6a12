"""Token counts of texts, for tokenizers that drop white space.

Most words of a text are a token of their own. Which entries of the vocabulary
are such whole tokens is settled once, by encoding each entry alone: an entry
may also be out of reach of the merges and then falls apart. Words found among
the whole tokens are counted as they are; only the others are cut into
pre-tokens, and only pre-tokens that are no whole tokens are merged.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.llm.common import annotate

TOKEN_LIMIT = 2048
KNOWN_WORDS = 1 << 18      # counts that a task remembers besides the whole tokens


def _drops_white_space(tokenizer) -> bool:
    """Whether words can be counted one by one: white space around them changes nothing."""
    def ids(text):
        return tokenizer.encode(text, add_special_tokens=False).ids
    return ids(" \t some \n\n words\v\f\r. ") == ids("some") + ids("words") + ids(".") and not ids(" \n ")


def whole_tokens(tokenizer) -> set[bytes]:
    """The strings of the vocabulary, as UTF-8, that the tokenizer encodes as exactly one token."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    entries = [entry.removesuffix(suffix) for entry in tokenizer.get_vocab(with_added_tokens=False)
               if entry.endswith(suffix)]
    words = {text for entry in entries for text in (entry, _plain(entry)) if text}
    words = sorted(w for w in words if not any(c.isspace() for c in w))
    encoded = tokenizer.encode_batch(words, add_special_tokens=False)
    return {word.encode() for word, found in zip(words, encoded) if len(found.ids) == 1}


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for their own code; the other bytes, in
    order, for the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in own]
    return {chr(byte): byte for byte in own} | {chr(256 + i): byte for i, byte in enumerate(others)}


_BYTES = _byte_letters()


def entry_bytes(entry: str) -> bytes:
    """The bytes that an entry of a byte-level vocabulary stands for."""
    return bytes(_BYTES[letter] for letter in entry)


def _plain(entry: str) -> str | None:
    """The text that a byte-level entry stands for, if it is whole characters."""
    try:
        return entry_bytes(entry).decode()
    except (KeyError, UnicodeDecodeError):
        return None


class _WordCounts(dict):
    """Tokens per word; starts with the whole tokens and learns the words it is asked for."""

    def __init__(self, definition: str, whole: set[bytes]):
        from tokenizers import Tokenizer
        super().__init__(dict.fromkeys(whole, 1))
        self._tokenizer = Tokenizer.from_str(definition)
        self._whole = whole
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._limit = len(whole) + KNOWN_WORDS

    def __missing__(self, word: bytes) -> int:
        text = word.decode()
        if any(s in text for s in self._special):
            return len(self._tokenizer.encode(text, add_special_tokens=False).ids)
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        pieces = splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)
        count = 0
        for piece, _ in pieces:
            plain = entry_bytes(piece)
            count += 1 if plain in self._whole else len(self._tokenizer.model.tokenize(piece))
        if len(self) < self._limit and len(word) < 64:
            self[word] = count
        return count


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text", limit: int = TOKEN_LIMIT,
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    ``tokenizer_file`` is a byte-level JSON definition whose tokenizer drops
    white space; others are refused. It is read here and sent to the tasks.
    No begin or end tokens are added; special tokens that stand in a text are
    counted as the tokenizer finds them. NULL counts as an empty text: zeros.
    Each row is counted for itself, repeated ones too. ``keep`` names the
    columns to carry along (default: all); one that has the name of a new
    column is replaced.
    """
    from tokenizers import Tokenizer
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = source.read()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _drops_white_space(tokenizer):
        raise ValueError(f"the tokenizer in {tokenizer_file} does not drop white space")
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer.to_str(), whole_tokens(tokenizer)))

    def start():
        counts = _WordCounts(*shared.value)

        def compute(texts):
            sizes, tokens = [], []
            for text in texts.cast(pa.binary()):
                data = text.as_py() or b""
                sizes.append(len(data))
                tokens.append(sum(map(counts.__getitem__, data.split())))
            return [sizes, tokens]
        return compute

    outputs = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    counted = annotate(docs, [text_col], outputs, start, keep)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
