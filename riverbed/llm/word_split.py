"""Split texts into words as a stored tokenizer does before it looks for tokens."""

from __future__ import annotations

import json
import os
import unicodedata

import regex
from pyspark.sql import SparkSession

WORD_END = "</w>"


def tokenizer_spec(spark: SparkSession, path: str | None = None) -> str:
    """The JSON text of a tokenizer file, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> list[str]:
    """A printable character for each byte: itself if printable in Latin-1, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordSplitter:
    """Special tokens and words of a text, for files that lower-case and drop white space."""

    def __init__(self, spec: dict):
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._word = regex.compile(pattern)
        self._letters = byte_letters()

    def chunks(self, text: str | None) -> list[str]:
        """The text cut at blanks and line ends, which no word or special token crosses."""
        return text.replace("\n", " ").split(" ") if text else []

    def parts(self, text: str) -> list[str]:
        """Words in order; a special token's own string stands for itself."""
        if self._special is None or "<|" not in text:
            return self._words(text)
        out = []
        for i, part in enumerate(self._special.split(text)):
            out += [part] if i % 2 else self._words(part)
        return out

    def _words(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        # one letter at a time, a final sigma has no form of its own
        return self._word.findall(text.replace("Σ", "σ").lower())

    def letters(self, word: str) -> str:
        """The word's UTF-8 bytes as printable characters."""
        return word if word.isascii() and word.isprintable() else "".join(self._letters[b] for b in word.encode("utf-8"))


def parse_spec(text: str) -> dict:
    return json.loads(text)
