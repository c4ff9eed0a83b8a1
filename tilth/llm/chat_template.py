"""Chat template for formatting, tokenising and parsing conversation turns."""

import base64
import re

import tiktoken

USER, ASSISTANT = "user", "assistant"

# Delimiters around a turn's text. Other roles use the generic form [ROLE]system[SAYS]text[/ROLE].
ROLE_DELIMITERS = {USER: ("[INST]", "[/INST]"), ASSISTANT: ("<s>", "</s>")}
ROLE_START = "[ROLE]"
ROLE_SAYS = "[SAYS]"
ROLE_END = "[/ROLE]"
CONTROL_STRINGS = [
    *ROLE_DELIMITERS[USER],
    *ROLE_DELIMITERS[ASSISTANT],
    ROLE_START,
    ROLE_SAYS,
    ROLE_END,
]

# Pre-tokenisation pattern, applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ESCAPE_PATTERN = re.compile("|".join(map(re.escape, ["\\", *CONTROL_STRINGS])))
_UNESCAPE_PATTERN = re.compile(r"\\(.)")
# BPE merging is superlinear in the length of a run, so very long runs are split into chunks.
_LONG_RUN_PATTERN = re.compile(r"(\S{1000}|\s{1000})")


def escape(text: str) -> str:
    """Double backslashes and insert one after the first character of each control string."""
    return _ESCAPE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


class ChatTokenizer:
    """Byte-level BPE tokenizer built from a rank file, with a special token per control string."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._ids = {
            token: i for i, token in enumerate(CONTROL_STRINGS, max(ranks.values()) + 1)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._ids,
        )

    def _ordinary(self, text: str) -> list[int]:
        chunks = _LONG_RUN_PATTERN.split(escape(text))
        return [
            token for chunk in chunks for token in self._encoding.encode_ordinary(chunk)
        ]

    def encode_turn(
        self, role: str, text: str
    ) -> tuple[list[int], list[int], list[int]]:
        """Return the token ids of a turn's opening delimiter, text and closing delimiter."""
        if role in ROLE_DELIMITERS:
            opening, closing = (
                [self._ids[delimiter]] for delimiter in ROLE_DELIMITERS[role]
            )
        else:
            opening = [
                self._ids[ROLE_START],
                *self._ordinary(role),
                self._ids[ROLE_SAYS],
            ]
            closing = [self._ids[ROLE_END]]
        return opening, self._ordinary(text), closing

    def decode(self, tokens: list[int]) -> str:
        """Decode token ids to formatted text, preserving delimiters and escapes."""
        return self._encoding.decode(tokens)


def parse_turn(formatted: str) -> tuple[str, str]:
    """Parse a formatted turn into its role and text."""
    for role, (opening, closing) in ROLE_DELIMITERS.items():
        if formatted.startswith(opening):
            return role, unescape(formatted[len(opening) : -len(closing)])
    role, text = formatted[len(ROLE_START) : -len(ROLE_END)].split(ROLE_SAYS)
    return unescape(role), unescape(text)
