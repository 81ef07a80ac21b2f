"""Detection of licence notices by a paragraph classifier, confirmed against licence templates.

Lines that a sentence runs across are first joined into a paragraph, so that notices are read whole
however they are wrapped or commented out. A multinomial logistic regression on hashed words and word pairs
assigns each paragraph to a licence family or to "unknown". It is trained on the templates below, on pieces
of them, and on ordinary lines of the corpus. Its probabilities are calibrated on examples set aside, and a
prediction only counts if the paragraph's word pairs are largely those of the family's templates and it has
the words that tell the family from related ones. Lines outside the paragraphs found are judged alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.words import ALPHANUMERIC, Words, gram_hashes, split_words, text_slices
from cellflow.session import read_table

#: Lines of the corpus that serve as examples of text that is no licence notice, at most.
ORDINARY_LINES = 3000
BUCKETS = 4096
LEAST_PROBABILITY = 0.5
#: Notices are often broken into lines of about so many words.
LINE_WORDS = 8
#: Share of a paragraph's word pairs that must occur in the family's templates.
LEAST_LIKENESS = 0.6
#: A passage of fewer words only counts if it speaks of rights or a licence.
STATEMENT_WORDS = 6
STATEMENT = r"(?i)licen[cs]e|rights? reserved|public domain|creative commons|\bcc\b|gpl"

#: A sentence ends with its line after a full stop or colon, or after a licence's name or an address if the next
#: line starts with a capital.
_STOP = r"[.!?:][^\pL\pN]*$"
_NAME = r"(?i)(\blicen[cs]e|://\S*)[^\pL\pN]*$"
_CAPITAL = r"^[^\pL\pN]*\p{Lu}"


def _creative_commons(name: str, code: str) -> list[str]:
    return [
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"This work is licensed under the Creative Commons {name} 3.0 Unported License.",
        f"To view a copy of this license, visit http://creativecommons.org/licenses/{code.lower()}/4.0/ or send a letter "
        "to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.",
        f"Licensed under CC {code} 4.0.", f"Text is available under the Creative Commons {name} License.",
    ]


#: Notices of common licences, paragraph by paragraph. A passage that several licences share stands under
#: the most usual of them.
TEMPLATES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
        "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
        "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE.",
        "Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING "
        "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
        "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
        "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION "
        "WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
        "Released under the ISC License.", "This project is licensed under the terms of the ISC license.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "See the License for the specific language governing permissions and limitations under the License.",
        "Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0.",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License "
        "for more details.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see "
        "<https://www.gnu.org/licenses/>.",
        "if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL, version 2 or later.",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",
        "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public "
        "License for more details.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
        "Licensed under the GNU Lesser General Public License, version 2.1.", "Released under the GNU LGPL, version 3.",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
        "See the GNU Affero General Public License for more details.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
        "Licensed under the GNU Affero General Public License, version 3.", "Released under the GNU AGPL, version 3.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
        "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
        "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
        "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
        "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
        "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
        "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD 3-Clause License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
        "Licensed under the Eclipse Public License 2.0.",
    ],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions:",
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original "
        "software. If you use this software in a product, an acknowledgment in the product documentation would be "
        "appreciated but is not required.",
        "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original "
        "software.",
        "This notice may not be removed or altered from any source distribution.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
        "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        "For more information, please refer to <https://unlicense.org>",
    ],
    "CC-BY": _creative_commons("Attribution", "BY"),
    "CC-BY-SA": _creative_commons("Attribution-ShareAlike", "BY-SA"),
    "CC-BY-ND": _creative_commons("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-NC": _creative_commons("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-NC-SA": _creative_commons("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
    "CC-BY-NC-ND": _creative_commons("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.", "Released into the public domain under CC0 1.0 Universal.",
    ],
    "all-rights-reserved": ["All rights reserved.", "Copyright. All rights reserved."],
}
#: Words that tell related families apart. A line that has them can only belong to the families named here,
#: and a line without them to none of these.
MARKS = {
    r"(?i)attribution.non-?\s?commercial|\bby-nc\b": ("CC-BY-NC", "CC-BY-NC-SA", "CC-BY-NC-ND"),
    r"(?i)share-?\s?alike|\bby(-nc)?-sa\b": ("CC-BY-SA", "CC-BY-NC-SA"),
    r"(?i)no-?\s?deriv|\bby(-nc)?-nd\b": ("CC-BY-ND", "CC-BY-NC-ND"),
    r"(?i)\baffero\b|\bagpl": ("AGPL",),
    r"(?i)\b(lesser|library) general\b|\bgnu lesser\b|\blgpl|\bthis library\b": ("LGPL",),
}
#: The years and names between these words differ from notice to notice and are left out.
HOLDER = r"(?i)(copyright|©|\(c\)).{0,200}?(all rights reserved)"
FAMILIES = ("unknown", *TEMPLATES)


@dataclass
class LicenceModel:
    weights: np.ndarray          # per bucket and family, calibrated
    bias: np.ndarray


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, the line of each, and the number per line."""
    pairs, whole = gram_hashes(words, 2)
    line = words.text_of()
    bucket = np.concatenate([words.hashes, pairs[whole]]) % np.uint64(BUCKETS)
    line = np.concatenate([line, line[whole]])
    return bucket.astype(np.int64), line, np.bincount(line, minlength=len(words.first) - 1)


def _probabilities(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def _possible(lines: pa.Array) -> np.ndarray:
    """Per line and family: whether the line has the marks of the family and no others."""
    possible = np.ones((len(lines), len(FAMILIES)), bool)
    for mark, families in MARKS.items():
        has = pc.match_substring_regex(lines, mark).to_numpy(False).astype(bool)
        possible[:, 1:] &= has[:, None] == np.isin(FAMILIES[1:], families)
    return possible


def _likeness(words: Words) -> np.ndarray:
    """Per line and family, "unknown" being 0: the share of its word pairs that the templates have."""
    pairs, whole = gram_hashes(words, 2)
    line = words.text_of()[whole]
    total = np.bincount(line, minlength=len(words.first) - 1)
    share = [np.zeros(len(total))]
    for texts in TEMPLATES.values():
        own, full = gram_hashes(split_words(pa.array(texts), ALPHANUMERIC), 2)
        share.append(np.bincount(line, np.isin(pairs[whole], own[full]), minlength=len(total)) / np.maximum(total, 1))
    return np.array(share).T


def _pieces(text: str, random: np.random.Generator, number: int = 40) -> list[str]:
    """The text and runs of its words, as long as the lines into which notices are broken or longer."""
    words = text.split()
    pieces = [text]
    for _ in range(number):
        size = int(random.integers(min((len(words) + 1) // 2, LINE_WORDS), len(words) + 1))
        start = int(random.integers(0, len(words) - size + 1))
        pieces.append(" ".join(words[start:start + size]))
    return pieces


def train_licences(ordinary: list[str], rounds: int = 300) -> LicenceModel:
    """Fit and calibrate the classifier on the templates and on ordinary lines of text."""
    random = np.random.default_rng(0)
    lines, family = [], []
    for k, texts in enumerate(TEMPLATES.values(), 1):
        pieces = [p for t in texts for p in _pieces(t, random)]
        lines += pieces
        family += [k] * len(pieces)
    words = split_words(pa.array([*ordinary, "to be or not to be"]), ALPHANUMERIC)
    plain = [t for t, like in zip([*ordinary, "to be or not to be"], _likeness(words).max(1), strict=True)
             if like < LEAST_LIKENESS]
    lines, family = [*lines, *plain], np.array([*family, *[0] * len(plain)])
    bucket, line, count = _grams(split_words(pa.array(lines), ALPHANUMERIC))
    x = np.zeros((len(lines), BUCKETS), np.float32)
    np.add.at(x, (line, bucket), 1)
    x /= np.sqrt(np.maximum(count, 1))[:, None]
    y = np.eye(len(FAMILIES), dtype=np.float32)[family]
    aside = random.random(len(lines)) < 0.25
    balance = (1 / np.bincount(family, minlength=len(FAMILIES)))[family][:, None].astype(np.float32)
    balance /= balance[~aside].sum()
    weights, bias = np.zeros((BUCKETS, len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32)
    fitted, target, balance = x[~aside], y[~aside], balance[~aside]
    for _ in range(rounds):
        error = (_probabilities(fitted @ weights + bias) - target) * balance
        weights -= 10 * (fitted.T @ error + 1e-4 * weights)
        bias -= 10 * error.sum(0)
    scores = x[aside] @ weights + bias
    loss = {scale: -np.log((_probabilities(scores * scale) * y[aside]).sum(1) + 1e-9).mean()
            for scale in (0.25, 0.5, 1.0, 2.0, 4.0)}
    scale = min(loss, key=loss.get)
    return LicenceModel(weights * scale, bias * scale)


def _has(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(False).astype(bool)


def _paragraphs(lines: pa.Array, text: np.ndarray) -> np.ndarray:
    """Where paragraphs start: a line without words, the end of a sentence and the end of a text close them."""
    worded = _has(lines, r"[\pL\pN]")
    ends = _has(lines, _STOP)
    ends[:-1] |= _has(lines, _NAME)[:-1] & _has(lines, _CAPITAL)[1:]
    runs_on = worded[:-1] & worded[1:] & ~ends[:-1] & (text[:-1] == text[1:])
    return np.flatnonzero(np.concatenate([[True], ~runs_on]))


def _judge(model: LicenceModel, passages: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The passages that belong to a notice, with their families, probabilities and likenesses."""
    passages = pc.replace_substring_regex(passages, HOLDER, r"\1 \2")
    bucket, passage, count = _grams(split_words(passages, ALPHANUMERIC))
    norm = np.sqrt(np.maximum(count, 1))[:, None]
    scores = np.column_stack([np.bincount(passage, model.weights[bucket, k], minlength=len(count))
                              for k in range(len(FAMILIES))]) / norm + model.bias
    at = np.flatnonzero(scores[:, 1:].max(1) > scores[:, 0])
    near = passages.take(pa.array(at))
    probability = _probabilities(np.where(_possible(near), scores[at], -np.inf))
    best = probability.argmax(1)
    probability = probability[np.arange(len(at)), best]
    words = split_words(near, ALPHANUMERIC)
    like = _likeness(words)[np.arange(len(at)), best]
    found = (best > 0) & (probability >= LEAST_PROBABILITY) & (like >= LEAST_LIKENESS)
    found &= (words.counts() >= STATEMENT_WORDS) | _has(near, STATEMENT)
    return at[found], best[found], probability[found], like[found]


def _own_lines(lines: pa.Array, first: np.ndarray, end: np.ndarray, family: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Take lines of other text off both ends of the paragraphs found, such as a title without a full stop."""
    size = end - first
    line = np.repeat(end - np.cumsum(size), size) + np.arange(size.sum())
    paragraph = np.repeat(np.arange(len(size)), size)
    words = split_words(lines.take(pa.array(line)), ALPHANUMERIC)
    own = _likeness(words)[np.arange(len(line)), family[paragraph]] >= 0.5
    for i in np.flatnonzero(words.counts() == 1):       # without a pair, the word itself decides
        texts = TEMPLATES[FAMILIES[family[paragraph[i]]]]
        own[i] = words.hashes[words.first[i]] in split_words(pa.array(texts), ALPHANUMERIC).hashes
    low, high = end.copy(), first.copy()
    np.minimum.at(low, paragraph[own], line[own])
    np.maximum.at(high, paragraph[own], line[own] + 1)
    return np.where(low < high, low, first), np.where(low < high, high, end)


def _scan(model: LicenceModel):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            split = pc.split_pattern(batch.column("text"), "\n")
            size = pc.list_value_length(split).to_numpy(False)
            lines, text = split.flatten(), np.repeat(np.arange(len(size)), size)
            start = _paragraphs(lines, text)
            edges = np.append(start, len(lines))
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), lines), " ")
            at, *verdict = _judge(model, joined)
            first, end = _own_lines(lines, edges[at], edges[at + 1], verdict[0])
            # One row for each line of the paragraphs found.
            size = end - first
            line = np.repeat(end - np.cumsum(size), size) + np.arange(size.sum())
            paragraph, verdict = np.repeat(first, size), [np.repeat(v, size) for v in verdict]
            # Other lines of longer paragraphs can still be statements of their own.
            alone = np.repeat(np.diff(edges) > 1, np.diff(edges))
            alone[line] = False
            alone = np.flatnonzero(alone)
            at, *more = _judge(model, lines.take(pa.array(alone)))
            line, paragraph = np.append(line, alone[at]), np.append(paragraph, alone[at])
            best, probability, like = (np.append(v, m) for v, m in zip(verdict, more, strict=True))
            before = np.searchsorted(text, text[line])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text[line])), pa.array(line - before, pa.int32()),
                 pa.array(paragraph - before, pa.int32()), pa.array(np.array(FAMILIES)[best].tolist(), pa.string()),
                 pa.array(probability.astype(float)), pa.array(like.astype(float))],
                ["doc_id", "line", "paragraph", "family", "probability", "likeness"])
    return scan


def find_licences(documents: DataFrame, ordinary_lines: int = ORDINARY_LINES) -> DataFrame:
    """The lines of licence notices, with the licence family.

    Takes ``doc_id`` and ``text``; other columns are ignored, and null or empty texts have no notices.
    Returns ``doc_id``, ``line`` (from 0), ``paragraph``, the first line of the notice's paragraph,
    ``family``, its calibrated ``probability``, and ``likeness``, the share of the paragraph's word pairs
    that the family's templates have. At most ``ordinary_lines``
    lines, of documents chosen by a hash of their ids, serve as examples of other text.
    """
    docs = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Only ids are ordered over the whole corpus; texts are read for the few documents chosen.
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(ordinary_lines // 10)
    lines = (docs.join(F.broadcast(chosen), "doc_id").select(F.explode(F.split("text", "\n")).alias("line"))
             .orderBy(F.xxhash64("line"), "line"))
    model = train_licences([row.line for row in lines.limit(ordinary_lines).collect()])
    schema = docs.select("doc_id", F.lit(0).alias("line"), F.lit(0).alias("paragraph"), F.lit("").alias("family"),
                         F.lit(0.0).alias("probability"), F.lit(0.0).alias("likeness")).schema
    return docs.mapInArrow(_scan(model), schema)


def run_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All licence notices in the documents, line by line."""
    return find_licences(read_table(spark, data_dir, "documents"))
