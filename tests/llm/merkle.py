"""Pure-Python reference implementation of a Merkle manifest, computed level by level."""

import hashlib
from itertools import batched, groupby

DOCUMENT_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def _build_tree(hashes, fanout):
    """Return the root hash and each leaf's proof path, as its left and right siblings at every level."""
    paths = [[] for _ in hashes]
    positions = list(range(len(hashes)))
    while len(hashes) > 1:
        chunks = list(batched(hashes, fanout))
        for leaf_index, path in enumerate(paths):
            positions[leaf_index], offset = divmod(positions[leaf_index], fanout)
            path.append(
                (
                    chunks[positions[leaf_index]][:offset],
                    chunks[positions[leaf_index]][offset + 1 :],
                )
            )
        hashes = [digest(*chunk) for chunk in chunks]
    return hashes[0], paths


def compute_proofs(rows, tamper=lambda row: row, fanout=2):
    """Yield (ID, leaf, subroot, root, proof, recomputed root, is valid) per row, verifying ``tamper(row)``."""
    sorted_rows = sorted(
        rows,
        key=lambda r: (
            r[2] is not None,
            (r[2] or "").encode(),
            r[0] is not None,
            r[0],
            leaf(r),
        ),
    )
    groups = [list(members) for _, members in groupby(sorted_rows, lambda row: row[2])]
    subtrees = [_build_tree([*map(leaf, members)], fanout) for members in groups]
    root, subroot_paths = _build_tree([subroot for subroot, _ in subtrees], fanout)
    for members, (subroot, paths), subroot_path in zip(groups, subtrees, subroot_paths):
        for row, path in zip(members, paths):
            computed_hash, proof = leaf(tamper(row)), []
            for left_siblings, right_siblings in path + subroot_path:
                computed_hash = digest(*left_siblings, computed_hash, *right_siblings)
                proof += [*left_siblings, *right_siblings]
            yield row[0], leaf(
                row
            ), subroot, root, proof, computed_hash, computed_hash == root
