"""License notices in documents, found by conditional compression.

The words around each mention of a licence are compressed with each notice as a raw dictionary. The
notice that saves the most bytes is the likeliest one; it is confirmed by comparing the wording
itself. These blocks are somewhat longer than the longest notice, as a dictionary saves nothing on
long input.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from functools import cache, lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.sources.tables import read_table

_FREE = (
    "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
    "the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.",
)
#: Licence identifiers and the notices that grant them.
NOTICES = {
    "AGPL-3.0-or-later": [_FREE.format("program", "Affero General Public", 3)],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", " ".join(_BSD[:3])],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", _BSD[0], " ".join(_BSD)],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        "documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 "
        "as published by the Free Software Foundation.",
    ],
    "GPL-2.0-or-later": [_FREE.format("program", "General Public", 2)],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL-3.0-or-later": [_FREE.format("program", "General Public", 3)],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1-or-later": [_FREE.format("library", "Lesser General Public", "2.1")],
    "LGPL-3.0-or-later": [_FREE.format("library", "Lesser General Public", 3)],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "all-rights-reserved": ["All rights reserved."],
}
#: A tag names a licence by its identifier, of which some have a second form.
TAG = "SPDX-License-Identifier: "
TAGGED = {name: name for name in NOTICES if name != "all-rights-reserved"} | {"GPL-2.0-only": "GPL-2.0", "GPL-3.0-only": "GPL-3.0"}
#: Words that name another licence where they are added or missing.
DECISIVE = {"lesser", "affero", "not"}
#: Words before a notice that turn it into its opposite.
DENIALS = {"not", "never", "isn't", "aren't", "no", "longer"}
#: Words of which every notice, and any rewording of it, holds one.
CANDIDATE = r"(?i)licen[sc]|commons|\bCC\b|reserved|permission|redistribution"
MOST_CHANGED = 0.25
#: Punctuation and comment marks around words.
MARKS = ".,;:()\"'/*#-%<>!|"
#: Words that mark a line as a comment, or number it.
LINE_MARK = re.compile(r"(?i)rem|dnl|\(?\d[.)]")


def wording(text: str) -> list[str]:
    return [w for w in (word.strip(MARKS).lower() for word in text.split()) if w]


def reach(notice: list[str]) -> int:
    """The most words that a rewording of a notice holds."""
    return int((1 + MOST_CHANGED) * len(notice))


def differences(wanted: list[str], given: list[str]) -> tuple[list[str], bool, int, int]:
    """Words that ``given`` lacks (-) or adds (+) within the notice, whether it still is one, and
    where it starts and ends.

    Words before and after the notice don't count. A changed word with a digit or a hyphen, or
    a decisive one, names another licence or version, so it refutes.
    """
    blocks = [b for b in SequenceMatcher(None, wanted, given, autojunk=False).get_matching_blocks() if b.size]
    if not blocks:
        return [f"-{w}" for w in wanted], False, 0, 0
    core = max(range(len(blocks)), key=lambda i: blocks[i].size)

    def outermost(side: range, inner: int) -> int:
        """The last block on a side that belongs to the notice: those up to it match more words than they add."""
        best, gain, most = core, 0, 0
        for i in side:
            left, right = sorted((i, i + inner))
            gain += blocks[i].size - (blocks[right].b - blocks[left].b - blocks[left].size)
            if gain >= most:
                best, most = i, gain
        return best

    blocks = blocks[outermost(range(core - 1, -1, -1), 1) : outermost(range(core + 1, len(blocks)), -1) + 1]
    missing, extra, at = wanted[: blocks[0].a], [], blocks[0]
    for b in blocks[1:]:
        missing, extra, at = missing + wanted[at.a + at.size : b.a], extra + given[at.b + at.size : b.b], b
    missing = missing + wanted[at.a + at.size :]
    changed = missing + extra
    same = len(changed) <= MOST_CHANGED * len(wanted) and not any(w in DECISIVE or c.isdigit() or c == "-" for w in changed for c in w)
    return [f"-{w}" for w in missing] + [f"+{w}" for w in extra], same, blocks[0].b, at.b + at.size


def differences_at(wanted: list[str], given: list[str], at: int) -> tuple[list[str], bool, int, int]:
    """``differences`` to the likeliest place of the notice that holds the word ``at``."""
    low, high = max(0, at - reach(wanted)), at + reach(wanted) + 1
    while True:
        changes, same, start, stop = differences(wanted, given[low:high])
        start, stop = start + low, stop + low
        if start == stop or start <= at < stop:
            return changes, same and start < stop, start, stop
        low, high = (stop, high) if stop <= at else (low, start)


@cache
def _compressors():
    """Each notice's licence and wording with a compressor primed by it, and one without any."""
    primed = lambda text: zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    texts = [(name, text) for name, texts in NOTICES.items() for text in texts] + [(name, TAG + tag) for tag, name in TAGGED.items()]
    notices = [(name, wording(text), zstandard.ZstdCompressor(level=3, dict_data=primed(text))) for name, text in texts]
    return notices, zstandard.ZstdCompressor(level=3)


def denied(before: tuple[str, ...]) -> bool:
    """Whether the last words before a notice, within its sentence, deny it."""
    for word in before[:-4:-1]:
        if word.endswith((".", ";", ":")):
            return False
        if word.strip(MARKS).lower() in DENIALS:
            return True
    return False


@lru_cache(4096)
def notice_at(block: tuple[str, ...], at: int) -> tuple[str, int, list[str], int, int] | None:
    """License, saved bytes, changes, start and end of the notice that holds the word ``at``."""
    notices, plain = _compressors()
    given = [word.strip(MARKS).lower() for word in block]
    present = set(given)
    likely = [n for n in notices if sum(w not in present for w in n[1]) <= MOST_CHANGED * len(n[1])]
    if not likely:
        return None
    data = " ".join(block).encode()
    saved = lambda data, compressor: len(plain.compress(data)) - len(compressor.compress(data))
    # Best first; equal savings and near misses are told apart by wording.
    for name, wanted, compressor in sorted(likely, key=lambda n: -saved(data, n[2])):
        changes, same, start, stop = differences_at(wanted, given, at)
        if same and not denied(block[:start]):
            return name, saved(" ".join(block[start:stop]).encode(), compressor), changes, start, stop
    return None


def notices_in(lines: list[str]) -> list[tuple[int, str, int, list[str]]]:
    """First line (from 0), license, saved bytes and changes of every notice in neighbouring lines."""
    block, places = [], []
    for place, line in enumerate(lines):
        given = [w for w in line.split() if w.strip(MARKS)]
        given = given[1:] if len(given) > 1 and LINE_MARK.fullmatch(given[0]) else given
        block += given
        places += [place] * len(given)
    longest = max(reach(wanted) for _, wanted, _ in _compressors()[0])
    mention, found, end = re.compile(CANDIDATE), [], 0
    for at, word in enumerate(block):
        if at < end or not mention.search(word):
            continue
        low = max(end, at - longest)
        notice = notice_at(tuple(block[low : at + longest + 1]), at - low)
        if notice:
            found.append((places[low + notice[3]], *notice[:3]))
            end = low + notice[4]
    return found


def _match(batches):
    for batch in batches:
        rows, found = [], []
        for row, text in enumerate(batch["text"].to_pylist()):
            notices = notices_in(text.split("\n"))
            rows += [row] * len(notices)
            found += notices
        columns = list(zip(*found, strict=True)) or [(), (), (), ()]
        kinds = (pa.int32(), pa.string(), pa.int32(), pa.list_(pa.string()))
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), *arrays], ["doc_id", "at", "license", "saved_bytes", "changes"])


def license_notices(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` (from 1), ``license``, ``saved_bytes`` and ``changes`` per notice.

    Every text is looked at in full. A notice may run over several lines, with comment marks before
    them, and counts for its first line; one line may hold several. ``changes`` lists the words that
    differ from the standard notice. Texts without a notice, null and empty ones give no row;
    repeated rows repeat theirs; other columns are not looked at.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where(F.col("text").rlike(CANDIDATE)).select("doc_id", "text")
    found = texts.mapInArrow(_match, f"doc_id {kind}, at int, license string, saved_bytes int, changes array<string>")
    return found.select("doc_id", (F.col("at") + 1).alias("line_no"), "license", "saved_bytes", "changes")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_notices(read_table(spark, folder, "documents"))
