"""Parse an email-style message into quote levels and the passages at each level."""

import re
import unicodedata
from itertools import groupby
from operator import itemgetter

import xxhash

_QUOTE_PREFIX_PATTERN = re.compile(r"[ \t]{0,3}>[> \t]*")
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|said|schrieb.{0,80}|a écrit|escribió) ?:\s*$"
)
_ORIGINAL_MESSAGE_PATTERN = re.compile(
    r"\s*-{2,} ?Original Message ?-{2,}\s*", re.IGNORECASE
)
_HEADER_PATTERN = re.compile(r"(?:From|Sent|Date|To|Cc|Subject):")
_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?]) |(?<=。)")
_MAX_ATTRIBUTION_LENGTH = 200


def split_message(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Return the unquoted body and the distinct (level, hash, length) tuples of all passages.

    Level 0 is unquoted text. A passage is a sentence, normalized for case, Unicode form and
    line wrapping.
    """
    lines = _drop_attributions(_parse_quote_levels(text))
    passage_lengths = {}
    for (level, has_content), group in groupby(
        lines, lambda line: (line[0], bool(line[1].strip()))
    ):
        if has_content:
            paragraph = unicodedata.normalize(
                "NFKC", " ".join(map(itemgetter(1), group))
            ).casefold()
            for sentence in _SENTENCE_END_PATTERN.split(" ".join(paragraph.split())):
                if normalized := sentence.replace(" ", ""):
                    passage_lengths[
                        level, xxhash.xxh64_intdigest(normalized.encode()) - 2**63
                    ] = len(normalized)
    unquoted_groups = (
        group for level, group in groupby(lines, itemgetter(0)) if level == 0
    )
    unquoted_blocks = (
        "\n".join(map(itemgetter(1), group)).strip("\n") for group in unquoted_groups
    )
    body = "\n".join(block for block in unquoted_blocks if block.strip())
    return body, [
        (*passage_key, length) for passage_key, length in passage_lengths.items()
    ]


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return (quote level, content) for each line.

    Each ``>`` adds a level, and an "Original Message" separator adds one to the lines after it.
    """
    lines = []
    separator_depths = []
    in_headers = False
    for line in text.replace("\r\n", "\n").split("\n"):
        prefix_match = _QUOTE_PREFIX_PATTERN.match(line)
        depth, content = (
            (prefix_match[0].count(">"), line[prefix_match.end() :])
            if prefix_match
            else (0, line)
        )
        while separator_depths and separator_depths[-1] > depth:
            separator_depths.pop()
        if _ORIGINAL_MESSAGE_PATTERN.fullmatch(content):
            separator_depths.append(depth)
            in_headers = True
        elif not (in_headers and _HEADER_PATTERN.match(content)):
            lines.append((depth + len(separator_depths), content))
            in_headers = False
    return lines


def _drop_attributions(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Drop lines like "Kim wrote:" that introduce a deeper quote."""
    filtered_lines, next_level = [], 0
    for level, content in reversed(lines):
        may_be_attribution = (
            level < next_level and len(content) <= _MAX_ATTRIBUTION_LENGTH
        )
        if not (may_be_attribution and _ATTRIBUTION_PATTERN.search(content)):
            filtered_lines.append((level, content))
        if content.strip():
            next_level = level
    return filtered_lines[::-1]
