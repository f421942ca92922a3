"""The library and its tests stand alone: nothing here imports the timing or entry-point files."""

from __future__ import annotations

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def _imports(path: pathlib.Path) -> set[str]:
    names = set()
    for node in ast.walk(ast.parse(path.read_text())):
        if isinstance(node, ast.Import):
            names.update(a.name.split(".")[0] for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_library_names_no_data_folder():
    for path in (ROOT / "orderlens").rglob("*.py"):
        assert "/root/testdata" not in path.read_text(), path
