"""Read exported documents in full with standard parsers, as a downstream consumer would."""

import json
import re
from pathlib import Path
from xml.etree import ElementTree

GEXF_NAMESPACE = "{http://www.gexf.net/1.2draft}"


def pieces(folder) -> list[Path]:
    return sorted(Path(folder).glob("part-*"))


def concat_part_files(folder) -> bytes:
    return b"".join(part_file.read_bytes() for part_file in pieces(folder))


def gexf_elements(folder) -> tuple[list[dict], list[dict]]:
    """Validate the GEXF document structure and return its node and edge attributes."""
    content = concat_part_files(folder)
    assert content.startswith(b'<?xml version="1.0" encoding="UTF-8"?>')
    root = ElementTree.fromstring(content)
    assert (root.tag, root.attrib) == (f"{GEXF_NAMESPACE}gexf", {"version": "1.2"})
    (graph,) = root
    assert graph.attrib == {"mode": "static", "defaultedgetype": "directed"}
    nodes, edges = graph
    assert (nodes.tag, edges.tag) == (
        f"{GEXF_NAMESPACE}nodes",
        f"{GEXF_NAMESPACE}edges",
    )
    return [node.attrib for node in nodes], [edge.attrib for edge in edges]


def sanitize_xml(text: str) -> str:
    return re.sub(r"[\x00-\x08\x0b\x0c\x0e-\x1f]", "\N{REPLACEMENT CHARACTER}", text)


def read_journal_entries(folder) -> list[dict]:
    """Return the entries logged by recording sessions in ``folder``, sorted by arrival time."""
    files = Path(folder).glob("[!_]*.json")
    entries = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    return sorted(entries, key=lambda entry: entry["received_ns"])
