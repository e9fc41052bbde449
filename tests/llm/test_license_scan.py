"""License templates against a word-by-word matcher, and the job's columns."""

import re

import pytest

from basketlab.llm.license_scan import Automaton, document_licenses, find_licenses
from basketlab.llm.license_texts import LICENSES
from llm.made_up import LOWER, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"mit": ["mit license"], "twice": ["a a"]}
#: A template, and all its wordings as regular expressions over words joined by blanks.
TEMPLATES = {
    "held": ('<<beginOptional>>The <<beginOptional>>very <<endOptional>>free license <<endOptional>>May be used '
             'by <<var;match=".{1,12}">> or others <<beginOptional>>forever<<endOptional>>',
             r"(?:the (?:very )?free license )?may be used by (?=\S)(?:.{1,12}) or others(?: forever)?"),
    "either": ('kept <<var;match="as is|so">> <<var;match=".{0,6}">> end', r"kept (?:as is|so)(?: .{1,6})? end"),
}
TEXTS = [
    "The very free license: may be USED by Ada L. or others, forever!", "may be used by or others", "the free license",
    "the free license may be used by a much too long name or others", "May be used by x or others or others forever.",
    "kept as is end", "kept so, end. kept so abc end, kept so abcdefgh end; kept end", "MIT license; mit\nLicense mit",
    "a a a a", "may be used by or or others", "", None, " -- ", "mit", "license mit license " * 3000,
    "very free license may be used by é or others",
]


def _places(text):
    words = WORD.findall((text or "").translate(LOWER))
    found = set()
    for label, phrase in PHRASES.items():
        p = phrase[0].split()
        found |= {(label, True, i, i + len(p)) for i in range(len(words)) if words[i:i + len(p)] == p}
    for label, (_, pattern) in TEMPLATES.items():
        spans = set()
        for begin in range(len(words)) if len(words) < 100 else ():
            spans |= {(begin, end) for end in range(begin + 1, len(words) + 1)
                      if re.fullmatch(pattern, " ".join(words[begin:end]))}
        found |= {(label, False, a, b) for a, b in spans
                  if not any(c <= a and b <= d and (a, b) != (c, d) for c, d in spans)}
    return len(words), found


def test_places_equal_a_plain_matcher(spark):
    docs = documents(spark, TEXTS)
    got = find_licenses(docs, PHRASES, {k: [t] for k, (t, _) in TEMPLATES.items()}).collect()
    assert len(got) == len(TEXTS) + 1
    for r in got:
        n, want = _places(TEXTS[r.doc_id])
        assert (r.n_words, {tuple(p) for p in r.places}, len(r.places)) == (n, want, len(want))
        assert r.n_covered == len({i for _, _, a, b in want for i in range(a, b)})
        assert [p.start for p in r.places] == sorted(p.start for p in r.places)
    assert find_licenses(docs.limit(0)).count() == 0


def test_every_license_accepts_its_own_wording(spark):
    """Each template with all of its optional wording, and with none of it."""
    rows = []
    for label, templates in LICENSES.items():
        for t in templates:
            for optional in (True, False):
                text = t
                while not optional and "<<beginOptional>>" in text:
                    text = re.sub(r"<<beginOptional>>((?!<<beginOptional>>).)*?<<endOptional>>", " ", text, flags=re.DOTALL)
                text = re.sub(r'<<var;match="\.\{.*?">>', " Ada Example ", text)
                text = re.sub(r'<<var;match="(.*?)(\|.*?)?">>', r" \1 ", text)
                rows.append((label, "Some words before. " + re.sub(r"<<\w+>>", " ", text) + " And after."))
    got = {r.doc_id: {p.label for p in r.places if not p.named}
           for r in find_licenses(documents(spark, [t for _, t in rows])).collect()}
    assert all(rows[i][0] in labels for i, labels in got.items()), got
    changed = [t.replace("conditions", "terms") for label, t in rows if label == "BSD-2-Clause"]
    assert not any(r.places for r in find_licenses(documents(spark, changed)).collect())


@pytest.mark.parametrize("template", ['<<var;match=".{1,9}">> license', "<<beginOptional>>free<<endOptional>>", "..."])
def test_templates_need_wording_of_their_own(template):
    with pytest.raises(ValueError):
        Automaton([template])


def test_job_counts_phrases(spark, scratch):
    rows = ["Released under the MIT License, not the Apache License.", "nothing here", None,
            "This work is licensed under the GNU General Public License, version 3", "general public license"]
    documents(spark, rows).dropDuplicates().write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in document_licenses(spark, scratch).collect()}
    assert got[0] == (9, 2, 3, 7, "apache,mit", "MIT,apache,mit", 7 / 9)
    assert got[1] == (2, 0, None, None, "", "", 0) and got[2] == (0, 0, None, None, "", "", 0)
    assert got[3] == (12, 1, 7, 7, "gpl", "GPL-3.0,gpl", 9 / 12) and got[4][-1] == 1
