import textwrap

from cellflow.llm import licences

# Sources, names and the changed wordings are made up for the test.
CODE = "#!/usr/bin/env python\n{}\n\nimport os\n\ndef area(width, height):\n    return width * height\n"


def notice(family, paragraphs, width, leader):
    text = "\n\n".join(textwrap.fill(p, width - len(leader)) for p in licences.TEMPLATES[family][:paragraphs])
    return "\n".join((leader + line).rstrip() for line in text.split("\n"))


def test_wrapped_and_commented_notices_are_found_whole(spark):
    sizes = {"MIT": 3, "ISC": 2, "Apache-2.0": 2, "GPL": 3, "LGPL": 3, "AGPL": 1, "BSD": 5, "MPL-2.0": 1, "Zlib": 5}
    cases = [(family, CODE.format(notice(family, size, width, leader))) for family, size in sizes.items()
             for leader in ("# ", " * ", "") for width in (50, 70, 79, 100)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = {}
    for r in licences.find_licences(docs).collect():
        found.setdefault(r.doc_id, {})[r.line] = r.family
    for i, (family, text) in enumerate(cases):
        lines = text.split("\n")
        wanted = {n for n in range(1, lines.index("import os")) if any(map(str.isalpha, lines[n]))}
        assert found[i] == dict.fromkeys(wanted, family), (family, text)


def test_wordings_outside_the_templates(spark):
    texts = {
        "MIT": "Permission is hereby granted, free of charge, to any person who obtains a copy of this software\n"
               "and its associated documentation files (the \"Software\"), to deal in the Software without\n"
               "any restriction, including the rights to use, copy, modify, merge, publish and distribute it.",
        "BSD": "THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND ANY EXPRESS OR\n"
               "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY\n"
               "AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
        "GPL": "Gardener is free software; you can redistribute it and/or modify it under the terms of the\n"
               "GNU General Public License as published by the Free Software Foundation; version 2 of the\n"
               "License.",
    }
    plain = "the software was sold\nto a museum that keeps\nold machines of any kind"
    docs = spark.createDataFrame([*texts.items(), ("none", plain)], "doc_id string, text string")
    found = sorted((r.doc_id, r.line, r.paragraph, r.family) for r in licences.find_licences(docs).collect())
    assert found == sorted((family, line, 0, family) for family in texts for line in range(3))


def test_statements_in_lists_keep_their_own_family(spark):
    text = ("Home\nAbout us\nCreative Commons Attribution-ShareAlike 4.0 International License\n"
            "Creative Commons Attribution 4.0 International License\nthe software\nContact")
    docs = spark.createDataFrame([(1, text), (2, None), (3, "\n\n")], "doc_id long, text string")
    assert sorted((r.doc_id, r.line, r.family) for r in licences.find_licences(docs).collect()) == [
        (1, 2, "CC-BY-SA"), (1, 3, "CC-BY")]
