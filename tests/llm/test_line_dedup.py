from __future__ import annotations

import pytest

from starmart.llm.line_dedup import remove_repeated_chunks

PASSAGE = [f"shared line {i} of a passage" for i in range(40)]


def cut(docs_of, texts):
    return {r.doc_id: r.text for r in remove_repeated_chunks(docs_of(texts)).collect()}


def test_later_copies_go_and_everything_else_stays(docs_of):
    own = {i: [f"own line {i} {j}" for j in range(12)] for i in range(1, 6)}
    texts = [(i, "\n".join([*own[i][:6], *PASSAGE, *own[i][6:]])) for i in own]
    texts += [(9, None), (10, ""), (11, "one line"), (12, "one line"), (None, "\n".join(PASSAGE))]
    out = {r.doc_id: r for r in remove_repeated_chunks(docs_of(texts)).collect()}
    before = dict(texts)
    assert out[1].text == before[1]
    for i in range(2, 6):
        assert out[i].text.split("\n") == own[i]
    for i in (9, 10, 11, 12, None):
        assert out[i].text == before[i]
    assert {(r.component_id, r.row, r.text_key) for r in out.values()} == {("own", "own", 7)}


@pytest.mark.parametrize("size", [2, 3, 4, 5])
def test_short_passages_go_whole_wherever_they_lie(docs_of, size):
    texts, kept = [], {}
    for p in range(30):
        passage = [f"passage {p} line {j}" for j in range(size)]
        for copy in range(3):
            own = [f"own {p} {copy} {j}" for j in range(4)]
            at, i = (p + copy) % 5, copy * 100 + p
            texts.append((i, "\n".join([*own[:at], *passage, *own[at:]])))
            kept[i] = "\n".join(own) if copy else texts[-1][1]
    assert cut(docs_of, texts) == kept


def test_odd_lines(docs_of):
    texts = [
        (1, "a\n\nb\r\nc\n"), (2, "own\n\na\n\nb\r\nc\n\nend\r\n"), (3, "a\nb\r"), (4, "a\n\nx\n\n"), (5, "a\n\ny"),
        (6, "s\ns\ns"), (7, "t\nt\nt\nt"), (8, "u\nv\nu\nv\nu"), (9, "\n\n"), (10, "\n\n"), (11, "a\n\nb\r"),
    ]
    changed = {2: "own\n\n\nend\r\n", 7: "t\nt", 8: "u\nv", 11: ""}
    assert cut(docs_of, texts) == dict(texts) | changed


def test_removed_lines_are_those_of_a_plain_scan(docs_of):
    texts = [(i, "\n".join(f"l{(i * 7 + j * j) % 23}" for j in range(i % 30))) for i in range(80)]
    first, expected = {}, {}
    for i, text in texts:
        lines = text.split("\n")
        gone = set()
        for k, pair in enumerate(zip(lines, lines[1:])):
            if first.setdefault(pair, (i, k)) not in ((i, k), (i, k - 1)):
                gone |= {k, k + 1}
        expected[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    assert expected != dict(texts)
    assert cut(docs_of, texts) == expected
    assert remove_repeated_chunks(docs_of([])).count() == 0


def test_rows_that_share_a_doc_id(docs_of):
    rows = remove_repeated_chunks(docs_of([(5, "x\ny"), (5, "x\ny"), (6, "x\ny"), (7, "p\nq"), (7, "p\nq\nr")])).collect()
    assert sorted(r.text for r in rows if r.doc_id < 7) == ["", "x\ny", "x\ny"]
    assert sum("p\nq" in r.text for r in rows) == 1
