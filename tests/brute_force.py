"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from __future__ import annotations

import html
import io
import re
import zipfile
from html.parser import HTMLParser

import numpy as np


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        row = [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


class ParsedPage(HTMLParser):
    """Extract an HTML page's links and the cells of its first table, each as ``[row, column, text, is_header]``."""

    def __init__(self, markup: str | None):
        super().__init__()
        self.links, self.cells = [], []
        self._tables = 0
        self._row = -1
        self._column = -1
        self._in_cell = False
        self.feed(markup or "")

    def handle_starttag(self, tag, attrs):
        self._tables += tag == "table"
        if tag == "a" and "href" in dict(attrs):
            self.links.append(dict(attrs)["href"])
        elif tag == "tr" and self._tables == 1:
            self._row, self._column = self._row + 1, -1
        elif tag in ("td", "th") and self._tables == 1:
            self._column, self._in_cell = self._column + 1, True
            self.cells.append([self._row, self._column, "", tag == "th"])

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self._in_cell:
            self._in_cell = False
            self.cells[-1][2] = " ".join(self.cells[-1][2].split())

    def handle_data(self, data):
        if self._in_cell:
            self.cells[-1][2] += data


def parse_workbook_cells(content: bytes) -> list[tuple[int, int, str]] | None:
    """Parse the non-empty cells of a workbook's first sheet with regexes. Return None if it is not a ZIP archive."""

    def extract_text(markup: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", markup))

    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    members = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search('r:id="(.*?)"', members["xl/workbook.xml"])[1]
    sheet = re.search(
        f'Id="{rel_id}"[^>]*Target="(?:/xl/)?(.*?)"',
        members["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = [
        extract_text(item)
        for item in re.findall("(?s)<si>(.*?)</si>", members["xl/sharedStrings.xml"])
    ]
    cells = [
        (
            int(row) - 1,
            ord(col) - ord("A"),
            (
                shared_strings[int(extract_text(body))]
                if 't="s"' in attrs
                else extract_text(body)
            ),
        )
        for col, row, attrs, body in re.findall(
            r'(?s)<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', members[f"xl/{sheet}"]
        )
    ]
    return [cell for cell in cells if cell[2]]


def min_kmeans_cost(points: np.ndarray, n_clusters: int, starts: int = 60) -> float:
    """Return the lowest k-means cost (sum of squared distances) over ``starts`` random initializations."""
    rng, best_cost = np.random.default_rng(0), np.inf
    for _ in range(starts):
        centroids = points[
            rng.choice(len(points), min(n_clusters, len(points)), replace=False)
        ]
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        best_cost = min(best_cost, distances.min(axis=1).sum())
    return best_cost
