"""Fast ids of a BPE vocabulary with word ends, for many texts at a time.

The vocabulary lower-cases, drops white space and marks each word's last
symbol. A batch holds few distinct words, so each is encoded once and its ids
are copied to every place it stands. The merge order of the vocabulary is the
order of its ids; with the word-end mark written as a space byte, the ids are
ranks that a byte-pair encoder can use directly.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import regex

from markflow.llm.words import find_words, in_parts

_WORD_END = "</w>"
#: Characters whose words are in memory at once.
_PART = 1 << 22
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")
_OTHER_SPACE = regex.compile(r"[^\S\n]")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class WordCodec:
    def __init__(self, tokenizer_json: bytes):
        import tiktoken

        letters = _byte_letters()
        ranks = {}
        vocab = json.loads(tokenizer_json)["model"]["vocab"]
        for token, rank in vocab.items():
            closed = token.endswith(_WORD_END) and token != _WORD_END
            stem = token[: -len(_WORD_END)] if closed else token
            if all(c in letters for c in stem) and not token.startswith("<|"):
                ranks[bytes(letters[c] for c in stem) + b" " * closed] = rank
        self._line_end = ranks[b"\n "]
        self._encoding = tiktoken.Encoding("words", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def _encode_words(self, lines: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, one a line, and each word's bounds."""
        text = unicodedata.normalize("NFC", lines + "\n").replace("Σ", "σ").lower()
        if not text.isascii():
            text = _OTHER_SPACE.sub(" ", text)
        ids = np.array(self._encoding.encode_ordinary(_PIECES.sub(r"\g<0> ", text)), dtype="<u4")
        breaks = ids == self._line_end
        return ids[~breaks], np.concatenate([[0], np.flatnonzero(breaks) - np.arange(np.count_nonzero(breaks))])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``texts`` one after another, and each text's bounds."""
        parts = [self._encode_part(texts[part]) for part in in_parts(texts, _PART)]
        sizes = [np.diff(bounds) for _, bounds in parts]
        return np.concatenate([np.empty(0, "<u4"), *(ids for ids, _ in parts)]), np.cumsum(np.concatenate([[0], *sizes]).astype(np.int64))

    def _encode_part(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = find_words(texts)
        if not len(found.hashes):
            return np.empty(0, "<u4"), np.zeros(len(found.bounds), np.int64)
        _, first, place = np.unique(found.hashes, return_index=True, return_inverse=True)
        data, spans = found.data, zip(found.starts[first].tolist(), found.ends[first].tolist())
        ids, at = self._encode_words(b"\n".join([data[a:b] for a, b in spans]).decode("utf-8", "surrogatepass"))
        sizes = np.diff(at)[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(at[:-1][place] - ends[:-1], sizes) + np.arange(ends[-1])
        return ids[source], ends[found.bounds]


def read_vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> bytes:
    """The vocabulary file ``name`` of a tokenizer folder (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
