"""Known licence texts and notices in documents, by digest of a canonical form.

The canonical form of a text has lower-case letters and digits alone, without copyright lines and
with one spelling for equivalent wordings.  Whole documents are joined to the table of known digests.  Inside
documents, from each line on that begins like a known text, the runs of whole lines as long as such a text are
looked up by their digest, however the text is wrapped.
The whole texts of the longer licences are in the folder ``license_texts``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import md5
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

# Wordings that mean the same, written as they stand in the canonical form.
EQUIVALENT = {
    "licence": "license",
    "https": "http",
    "noncommercial": "nc",
    "merchantibility": "merchantability",
    "releasedunder": "licensedunder",
    "distributedunder": "licensedunder",
    "thisworkis": "",
    "thissoftwareis": "",
    "thisprojectis": "",
}

_APACHE = 'Licensed under the Apache License, Version 2.0 (the "License")'
_APACHE_HEADER = f"""{_APACHE}; you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_MPL_HEADER = f"""{_MPL} If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""


def _gnu_headers(name: str, version: str) -> tuple[str, ...]:
    """What the GNU licences ask to put at the start of each file, up to the disclaimer."""
    return tuple(
        f"""This {work} is free software; you can redistribute it and/or modify it under the terms of the {name} as
        published by the Free Software Foundation; {which}"""
        for work in ("program", "library")
        for which in (
            f"either version {version} of the License, or (at your option) any later version.",
            f"version {version} of the License.", f"version {version}.",
        )
    )


NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0", "Licensed under Apache 2.0", _APACHE, _APACHE_HEADER,
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MPL-2.0": (_MPL, _MPL_HEADER, "SPDX-License-Identifier: MPL-2.0"),
    "GPL-2.0": _gnu_headers("GNU General Public License", "2"),
    "LGPL-2.1": _gnu_headers("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_headers("GNU Lesser General Public License", "3"),
    "MIT": ("Licensed under the MIT License", "Licensed under MIT", "SPDX-License-Identifier: MIT"),
    "GPL-3.0": (
        "Licensed under the GNU General Public License, version 3",
        "Licensed under the GNU General Public License v3.0",
        "Licensed under the GPL 3.0",
        *_gnu_headers("GNU General Public License", "3"),
    ),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0",),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
}

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""
_ISC_TAIL = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

{_AS_IS}"""
_ISC = f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

{_ISC_TAIL}"""
_ZERO_BSD = f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted.

{_ISC_TAIL}"""

TEXTS = {
    "MIT": (_MIT, f"MIT License\n\n{_MIT}", f"The MIT License (MIT)\n\n{_MIT}"),
    "ISC": (_ISC, f"ISC License\n\n{_ISC}"),
    "0BSD": (_ZERO_BSD, f"BSD Zero Clause License\n\n{_ZERO_BSD}"),
}


BSD_TITLES = {
    "BSD-2-Clause": ("BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'),
}
TERMS_END = "END OF TERMS AND CONDITIONS"  # instructions for use follow, which copies often leave out


def known_texts() -> dict[str, tuple[str, ...]]:
    """Notices, standard headers and whole texts of common licences, by licence name."""
    known = defaultdict(tuple, {name: NOTICES.get(name, ()) + TEXTS.get(name, ()) for name in NOTICES | TEXTS})
    for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        name, text = file.stem, file.read_text(encoding="utf-8")
        known[name] += (text,)
        if TERMS_END in text:
            terms = text.partition(TERMS_END)[0]
            known[name] += (terms, terms + TERMS_END)
        for title in BSD_TITLES.get(name, ()):
            reserved = f"All rights reserved.\n\n{text}"
            known[name] += (reserved, f"{title}\n\n{text}", f"{title}\n\n{reserved}")
    return dict(known)


def canonical(text: Column) -> Column:
    """The canonical form, with line ends kept.

    A line that begins with "copyright" goes, unless a licence's own sentence was wrapped there.
    """
    owner = r"copyright\b(?!,|[ \t]+(?:notice|license|licence|holder|owner|law|statement|interest|and|or|on|in)s?\b)"
    text = F.regexp_replace(F.lower(text), rf"(?m)^[ \t]*(?:{owner}|\(c\)(?![ \t]+you\b)|©)[^\n]*$", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")
    for wording, one in EQUIVALENT.items():
        text = F.replace(text, F.lit(wording), F.lit(one))
    return text


def known_digests(df: DataFrame, known: dict[str, tuple[str, ...]]) -> DataFrame:
    """(license_id, digest, size, start) of known texts, canonicalised like the documents."""
    rows = [(name, text) for name, texts in known.items() for text in texts]
    table = df.sparkSession.createDataFrame(rows, "license_id string, text string")
    whole = F.replace(canonical(F.col("text")), F.lit("\n"), F.lit(""))
    return table.select(
        "license_id", F.md5(whole).alias("digest"), F.length(whole).alias("size"), F.substring(whole, 1, 16).alias("start")
    ).where("size > 0").distinct()


def _find(names: dict[str, list[str]], sizes: dict[str, list[int]], width: int) -> Callable:
    """Names the licences that a whole text is (``whole``) and looks up runs of its lines; ``sizes`` has the
    sizes of the known texts by their first ``width`` letters."""

    def places(form: str, is_whole: list[str] | None) -> Iterator[tuple[str, int | None]]:
        for name in is_whole or ():
            yield name, None
        lines = form.split("\n")
        ends = list(accumulate(map(len, lines)))
        whole, stops, done = "".join(lines), set(ends), 0
        for line, (text, end) in enumerate(zip(lines, ends, strict=True), 1):
            start = end - len(text)
            if not text or start < done:
                continue
            for size in sizes.get(whole[start : start + width], ()):
                found = start + size in stops and names.get(md5(whole[start : start + size].encode()).hexdigest())
                if found:
                    done = start + size
                    for name in found:
                        if size < len(whole) or size == len(text):
                            yield name, line
                    break

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column("form").to_pylist(), batch.column("whole").to_pylist(), strict=True)
            found = [(row, *place) for row, text in enumerate(texts) for place in places(*text)]
            rows, licenses, lines = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(licenses, pa.string()), pa.array(lines, pa.int32())],
                names=["id", "license_id", "line"],
            )

    return run


def license_scan(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    known: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """(id, license_id, line): the known licences that a document, a line or several lines together are.

    ``line`` is where the licence begins, counted from 1, and null where the document as a whole is
    the licence; a document of a single line gives both rows.  Of known texts that begin at the same
    line the longest counts, and what stands inside it is not reported again.  ``known`` maps licence
    names to their texts (default: ``known_texts``).  Null and empty texts match nothing; repeated
    rows give repeated results.
    """
    table = known_digests(docs, known_texts() if known is None else known).collect()
    width = min((len(row.start) for row in table), default=1)
    names, sizes = defaultdict(list), defaultdict(set)
    for row in table:
        names[row.digest].append(row.license_id)
        sizes[row.start[:width]].add(row.size)
    sizes = {start: sorted(found, reverse=True) for start, found in sizes.items()}
    begins = sorted({start[:n] for start in sizes for n in range(1, min(width, 8) + 1)})
    # A local Arrow table has a known size, by which Spark decides whether to broadcast it.
    by_digest = pa.table({"digest": pa.array(list(names), pa.string()), "whole": pa.array(list(names.values()), pa.list_(pa.string()))})
    form = (
        docs.select(F.col(id_column).alias("id"), canonical(F.col(text_column)).alias("form"))
        .where(
            F.exists(F.split("form", "\n"), lambda line: F.substring(line, 1, 8).isin(begins))
            if width >= 8 else F.length("form") > 0
        )
        .withColumn("digest", F.md5(F.replace("form", F.lit("\n"), F.lit(""))))
        .join(docs.sparkSession.createDataFrame(by_digest), "digest", "left")
        .select("id", "form", "whole")
    )
    schema = T.StructType([form.schema["id"], T.StructField("license_id", T.StringType()), T.StructField("line", T.IntegerType())])
    return form.mapInArrow(_find(dict(names), sizes, width), schema)
