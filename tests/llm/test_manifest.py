"""The manifest and the check of a copy against a plain tree in memory, on made-up rows."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from tessera.llm.manifest import verify_documents

DOCS = "doc_id long, text string, lang string, source string, n_chars long, copy_text string, node string, root string"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _record(row, text):
    fields = (row[0], row[3], row[2], row[4], text)
    return _sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _tree(leaves):
    """The root, and per leaf the digests left and right of it on each level."""
    paths, nodes = [[] for _ in leaves], [(leaf, [k]) for k, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        parents = []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf].append(("".join(n[0] for n in run[:k]), "".join(n[0] for n in run[k + 1 :])))
            parents.append((_sha("".join(n[0] for n in run)), [leaf for n in run for leaf in n[1]]))
        nodes = parents
    return nodes[0][0], paths


def _expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[3]].append((r[0] is not None, r[0] or 0, _record(r, r[1]), _record(r, r[5]), r[0]))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf[2] for leaf in sorted(groups[g])]) for g in names]
    root, tops = _tree([t[0] for t in trees])
    found = Counter()
    for g, (subroot, paths), top in zip(names, trees, tops):
        for (_, _, leaf, copy, doc_id), path in zip(sorted(groups[g]), paths):
            folded = copy
            for left, right in path + top:
                folded = _sha(left + folded + right)
            proof = _sha("".join(left + right for left, right in path + top))
            found[doc_id, leaf, subroot, root, proof, folded, folded == root] += 1
    return found


def _rows(sizes):
    rows = []
    for source, size in sizes.items():
        for k in range(size):
            text = [None, "", "Ä b", "C" * 50_000, f"Text {source} {k}"][min(k, 4)]
            rows.append((len(rows), text, None if k % 7 == 0 else "en", source, k, text if k % 3 else (text or "x").lower(), "n", "r"))
    return rows


@pytest.mark.parametrize("sizes", [
    {"one": 1}, {"full": 16}, {None: 1, "": 17, "a": 1, "Z": 300, "é": 33, **{f"s{k}": 2 for k in range(20)}},
])
def test_proofs_match_a_tree_in_memory(spark, sizes):
    rows = _rows(sizes)
    rows += [rows[-1]] * 3 + [(None, "no id", None, "a", None, "no id", "", ""), (None, "no id", None, "a", None, "No id", "", "")]
    got = verify_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter(tuple(r) for r in got) == _expected(rows)


def test_only_changed_rows_fail(spark):
    rows = [(k, f"Text {k}", "en", "s", 6, f"Text {k}" if k != 77 else "text 77", "", "") for k in range(500)]
    got = verify_documents(spark.createDataFrame(rows, DOCS)).filter("not verified").collect()
    assert [r.doc_id for r in got] == [77]


def test_an_empty_table_has_no_proofs(spark):
    assert verify_documents(spark.createDataFrame([], DOCS)).count() == 0
