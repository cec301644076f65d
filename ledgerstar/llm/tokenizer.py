"""Tokenizers that are read once on the driver and shipped to executors, which need no local copy of the files."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from importlib.metadata import version
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from ledgerstar.llm.texts import decode_utf8, encode_utf8

LIBRARY_BY_EXTENSION = {
    ".json": "tokenizers",
    ".model": "sentencepiece",
    ".tiktoken": "tiktoken",
}

# The pre-tokenization pattern of GPT-2's byte-level BPE, needed because rank files don't include one. Whitespace is
# matched in chunks of 256, because tiktoken overflows its stack on a million single-character repetitions.
BYTE_BPE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s{1,256}(?!\S)|\s+"

# Any character outside Latin, Greek, Cyrillic and punctuation. Libraries built on different versions of Unicode may
# disagree on whether it is a letter.
_UNCOMMON_CHARACTER_PATTERN = r"[^\x00-\u04ff\u2000-\u206f]"


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer definition and its library. ``twin`` is an optional faster tokenizer with the same vocabulary."""

    library: str
    definition: bytes = field(repr=False)
    twin: Tokenizer | None = None

    @classmethod
    def from_file(
        cls, name: str, folder: str | None = None, *, same_as: str | None = None
    ) -> Tokenizer:
        """Load a tokenizer from an absolute path, or by name from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        For a .json file, ``same_as`` may name a rank file with the same vocabulary, which encodes four times as fast.
        It is used for all texts except those with special tokens or uncommon characters, where the two could differ.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"a tokenizer file ends in one of {', '.join(LIBRARY_BY_EXTENSION)}"
            )
        return cls(
            LIBRARY_BY_EXTENSION[path.suffix],
            path.read_bytes(),
            cls.from_file(same_as, folder) if same_as else None,
        )

    @property
    def digest(self) -> str:
        """A hash of the file contents and library versions, so it changes whenever token counts could."""
        header = f"{self.library} {version(self.library)} {self.twin.digest if self.twin else ''}\n"
        return hashlib.sha256(header.encode() + self.definition).hexdigest()

    def count(self, text: str | Column) -> Column:
        """Count the tokens in each text, without BOS/EOS tokens, truncation or padding. Null counts as zero."""
        return self._per_text(len, pa.int64(), text)

    def encode(self, text: str | Column) -> Column:
        """Encode each text as an array of token ids, using the same tokenization as ``count``."""
        return self._per_text(np.int32, pa.list_(pa.int32()), text)

    def _per_text(
        self,
        transform: Callable[[list[int]], Any],
        result_type: pa.DataType,
        text: str | Column,
    ) -> Column:
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self._encoder()
            for batch in batches:
                yield pa.array(
                    (transform(encode(value)) for value in decode_utf8(batch)),
                    result_type,
                )

        return arrow_udf(encode_texts, from_arrow_type(result_type))(encode_utf8(text))

    def _encoder(self) -> Callable[[str], list[int]]:
        if self.library == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(
                model_proto=self.definition
            ).encode
        if self.library == "tiktoken":
            lines = map(bytes.split, self.definition.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            encoding = tiktoken.Encoding(
                "ranks",
                pat_str=BYTE_BPE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            return encoding.encode_ordinary
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model = tokenizers.Tokenizer.from_buffer(self.definition)
        model.no_truncation()
        model.no_padding()

        def encode(text: str) -> list[int]:
            return model.encode_batch_fast([text], add_special_tokens=False)[0].ids

        if not self.twin:
            return encode
        special_tokens = (
            re.escape(token.content)
            for token in model.get_added_tokens_decoder().values()
        )
        fallback_patterns = [
            *map(re.compile, (_UNCOMMON_CHARACTER_PATTERN, *special_tokens))
        ]
        encode_fast = self.twin._encoder()
        return lambda text: (
            encode(text)
            if any(pattern.search(text) for pattern in fallback_patterns)
            else encode_fast(text)
        )
