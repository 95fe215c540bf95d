import collections
import itertools
import math
import random
import textwrap
from pathlib import PurePosixPath

from isotach.llm import license_templates as known
from isotach.llm.licenses import scan_licenses
from isotach.llm.queries import file_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
)
from tests.support import assert_same_rows

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def files(spark, rows):
    return documents(spark, rows, "repo string, path string")


def format_as_comment(text):
    return textwrap.fill(
        " ".join(text.split()), 60, initial_indent="# ", subsequent_indent="# "
    )


def test_detects_license_notices_anywhere_in_file(spark):
    filler = " ".join(generate_words(1, 30_000))
    bsd = (
        "Copyright (c) 2020 Made Up Ltd.\nAll rights reserved.\n\n" + known.BSD_CLAUSES
    )
    cases = {
        f"{filler}\n{MIT}": "MIT",
        f"{filler}. It is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licenced under the GNU GPLv2": "GPL-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "// SPDX-License-Identifier: MPL-2.0\nint x;": "MPL-2.0",
        format_as_comment(
            known.GNU_HEADER.format("GNU Lesser General Public License", "2.1")
        ): "LGPL-2.1",
        f"{bsd}\n{known.BSD_DISCLAIMER}": "BSD-2-Clause",
        f"{bsd}\n{known.BSD_THIRD_CLAUSE}\n{known.BSD_DISCLAIMER}": "BSD-3-Clause",
        f"All rights reserved.\n{APACHE}": "Apache-2.0",
        "Copyright 2020 Made Up Ltd. All rights reserved.": known.ALL_RIGHTS_RESERVED,
        "She lost her driving licence under the sofa.": None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    results = collect_by_doc_id(
        scan_licenses(
            files(spark, [(n, t, "r", f"{n}.c") for n, t in enumerate(cases)])
        )
    )
    assert [results[n].license for n in range(len(cases))] == list(cases.values())


def test_distinguishes_similar_licenses(spark):
    # Synthetic abridged licenses that keep the passages resembling other licenses.
    exhibit = known.LICENSE_TEXTS[1][1].partition("; ")[2]
    clauses = "\n\n".join(
        f"{n}. This License grants no warranty {n}." for n in range(5)
    )
    gnu = "GNU General Public License"
    cases = {
        f"MOZILLA PUBLIC LICENSE\nVersion 1.1\n\n{clauses}\n\n{exhibit}": "MPL-1.1",
        f"GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\n{clauses}": "LGPL-2.0",
        f"{gnu}\nVersion 1, February 1989\n\n{known.GNU_HEADER.format(gnu, 1)}": "GPL-1.0",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nNo warranty.": "CC0-1.0",
        f"Made Up Public License\n\n{clauses}\n\nSee the {gnu}, version 2.": "NOASSERTION",
    }
    headers = {
        known.GNU_HEADER.format(gnu, 4): "NOASSERTION",
        "This work is licensed under the CC BY-NC-SA 2.5": "NOASSERTION",
        f"# {known.SPDX_TAG_PREFIX}CC-BY-NC-ND-4.0": "CC-BY-NC-ND-4.0",
        f"/* {known.SPDX_TAG_PREFIX}GPL-2.0-or-later WITH Linux-syscall-note */": "GPL-2.0",
        f"// {known.SPDX_TAG_PREFIX}MIT OR Apache-2.0\nint x;": "MIT OR Apache-2.0",
        f"// {known.SPDX_TAG_PREFIX}(MIT AND EUPL-1.2)": "NOASSERTION",
        f"// {known.SPDX_TAG_PREFIX}MIT-0": "NOASSERTION",
    }
    rows = [(text, "LICENSE" if text in cases else "a.c") for text in cases | headers]
    result_df = scan_licenses(
        files(spark, [(n, t, str(n), path) for n, (t, path) in enumerate(rows)])
    )
    assert [row.license for row in sorted(result_df.collect())] == list(
        (cases | headers).values()
    )


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [("A", "license to copy and to share"), ("B", "license to sell")]
    notice = "a license to copy and to copy"

    def count_terms(text):
        return collections.Counter(
            [*text.split(), *zip(text.split(), text.split()[1:])]
        )

    def vectorize(text):
        weights = {
            term: (1 + math.log(count))
            * (
                1
                + math.log(
                    3
                    / (
                        1
                        + sum(
                            term in count_terms(template) for _, template in templates
                        )
                    )
                )
            )
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        w * vectorize(templates[0][1]).get(term, 0)
        for term, w in vectorize(notice).items()
    )
    result_df = scan_licenses(
        files(spark, [(1, notice, "r", "f")]), templates, min_similarity=0.1
    )
    assert_same_rows(result_df.select("license", "similarity"), [("A", cosine)], 1e-6)


def test_files_inherit_license_from_nearest_ancestor_in_same_repo(spark):
    cases = [
        (MIT, "r", "LICENSE", ("MIT", "license_file", "LICENSE")),
        (
            APACHE,
            "r",
            "lib/COPYING.txt",
            ("Apache-2.0", "license_file", "lib/COPYING.txt"),
        ),
        (
            "Ask us.",
            "r",
            "lib/own/license",
            ("NOASSERTION", "license_file", "lib/own/license"),
        ),
        ("code", "r", "top.c", ("MIT", "inherited", "LICENSE")),
        (None, "r", "library/a/b.c", ("MIT", "inherited", "LICENSE")),
        (
            "",
            "r",
            "./lib//deep/license.py",
            ("Apache-2.0", "inherited", "lib/COPYING.txt"),
        ),
        ("code", "r", "lib/own/x.c", ("NOASSERTION", "inherited", "lib/own/license")),
        (MIT, "r", "lib/deep/mine.c", ("MIT", "header", "lib/deep/mine.c")),
        ("code", "other", "lib/x.c", (None, None, None)),
        ("code", "r", None, (None, None, None)),
        (MIT, None, "LICENSE-MIT", ("MIT", "license_file", "LICENSE-MIT")),
        (
            APACHE,
            None,
            "LICENSE-APACHE",
            ("Apache-2.0", "license_file", "LICENSE-APACHE"),
        ),
        ("code", None, "a/x.c", ("Apache-2.0", "inherited", "LICENSE-APACHE")),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[3])]
    licenses_df = scan_licenses(
        files(spark, [(n, *case[:3]) for n, case in cases_with_ids])
    )
    result_df = licenses_df.select("doc_id", "license", "origin", "license_path")
    assert_same_rows(result_df, [(n, *case[3]) for n, case in cases_with_ids])


def test_empty_table_returns_no_licenses(spark):
    assert file_licenses(files(spark, [])).collect() == []


def reference_match(notices, templates):
    """Return the license and cosine similarity of the notice with the highest template overlap."""

    def count_terms(text):
        return collections.Counter([*text.split(), *itertools.pairwise(text.split())])

    def vectorize(text):
        return {
            term: (1 + math.log(count))
            * (1 + math.log((1 + len(templates)) / (1 + doc_freq[term])))
            for term, count in count_terms(text).items()
        }

    doc_freq = collections.Counter(
        t for _, text in templates for t in count_terms(text)
    )
    best_matches = []
    for notice in map(vectorize, notices):
        scored = []
        for name, template in ((name, vectorize(text)) for name, text in templates):
            overlap = sum(
                weight * template.get(term, 0) for term, weight in notice.items()
            )
            overlap /= math.hypot(*template.values())
            scored.append(
                (overlap, name, round(overlap / math.hypot(*notice.values()), 6))
            )
        best_matches.append(max(scored))
    return max(
        (match for match in best_matches if match[2] >= 0.7), default=(0, None, None)
    )[1:]


def test_scan_matches_brute_force_on_random_directory_trees(spark):
    # Generate license templates from a synthetic vocabulary.
    rng = random.Random(4)
    words = [f"x{a}{b}" for a in "abcdef" for b in "ghijkl"]
    templates = [
        (name, " ".join(["permission", *rng.choices(words, k=20)])) for name in "ABCDE"
    ]
    rows, declared_licenses = [], {}
    for doc_id in range(200):
        dir_path = "".join(rng.choices(["a/", "ab/", "b/"], k=rng.randrange(5)))
        is_license_file = rng.random() < 0.12
        first, *rest = rng.choice(templates)[1].split()
        noise_rate = rng.choice([0, 0.1, 0.3, 1] if is_license_file else [0.1, 1, 1])
        noisy_words = [
            rng.choice(words) if rng.random() < noise_rate else word for word in rest
        ]
        notice = " ".join([first, *noisy_words])
        text = f"{notice}\n\n{' '.join(rng.choices(words, k=5))}"
        path = dir_path + (f"LICENSE-{doc_id}" if is_license_file else f"{doc_id}.c")
        rows.append((doc_id, text, rng.choice(["r", "s", None]), path))
        name, similarity = reference_match(
            [notice, text][: 1 + is_license_file], templates
        )
        if name or is_license_file:
            origin = "license_file" if is_license_file else "header"
            declared_licenses[doc_id] = name or "NOASSERTION", similarity, origin, path

    def find_inherited_license(repo, path):
        for parent_dir in PurePosixPath(path).parents:
            candidates = [
                (name, similarity, "inherited", license_path)
                for doc_id, (
                    name,
                    similarity,
                    origin,
                    license_path,
                ) in declared_licenses.items()
                if origin == "license_file"
                and (rows[doc_id][2], PurePosixPath(license_path).parent)
                == (repo, parent_dir)
            ]
            if candidates:
                return min(
                    candidates, key=lambda match: (-(match[1] or 0), match[0], match[3])
                )
        return (None,) * 4

    expected = [
        (n, *location, *(declared_licenses.get(n) or find_inherited_license(*location)))
        for n, _, *location in rows
    ]
    assert {row[5] for row in expected} >= {"header", "license_file", "inherited"}
    assert_same_rows(
        scan_licenses(files(spark, rows), templates), expected, tolerance=2e-6
    )
