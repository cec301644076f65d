"""Extract raw cell values from a workbook's first sheet. Type casting is left to Spark."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
)

_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CHUNK_BYTES = 1 << 14

# A cell as (text, is_numeric).
Cell = tuple[str, bool]


class Workbook:
    """An xlsx file reader. ``from_1904`` is true if the file uses the 1904 date system instead of 1900."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook = ElementTree.fromstring(self._archive.read("xl/workbook.xml"))
        relationships = ElementTree.fromstring(
            self._archive.read("xl/_rels/workbook.xml.rels")
        )
        part_paths = {
            rel.attrib["Id"]: posixpath.join("/xl", rel.attrib["Target"]).lstrip("/")
            for rel in relationships
        }
        sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        (sheet_rel_id,) = (
            value for name, value in sheet.items() if name.endswith("}id")
        )

        self._namespace = workbook.tag.removesuffix("workbook")
        self._sheet_part = part_paths[sheet_rel_id]
        self._shared_texts = [
            self._text(item)
            for rel in relationships
            if rel.attrib["Type"].endswith("/sharedStrings")
            for item in self._children(part_paths[rel.attrib["Id"]], "{*}sst")
        ]
        self.from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.findall("{*}workbookPr")
        )

    def rows(self) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield ``(row_number, {column_number: cell})`` for the first sheet, skipping empty rows and cells."""
        value_tag = f"{self._namespace}v"
        inline_tag = f"{self._namespace}is"
        row_number = 0
        for row in self._children(self._sheet_part, "*/{*}sheetData"):
            row_number = int(row.get("r", row_number + 1))
            cells = {}
            column = 0
            for cell in row:
                address = cell.get("r")
                cell_type = cell.get("t", "n")
                column = (
                    column_number(address.rstrip("0123456789"))
                    if address
                    else column + 1
                )
                value = (
                    self._text(cell.find(inline_tag))
                    if cell_type == "inlineStr"
                    else cell.findtext(value_tag)
                )
                if value and cell_type == "s":
                    value = self._shared_texts[int(value)]
                if value and cell_type != "e":
                    cells[column] = (value, cell_type == "n")
            if cells:
                yield row_number, cells

    def _children(
        self, part_path: str, parent_xpath: str
    ) -> Iterator[ElementTree.Element]:
        """Stream the children of an element in an XML part, discarding them once read to bound memory use."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(part_path) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for element in document.findall(parent_xpath):
                    yield from element[:-1]
                    del element[:-1]
        parser.close()
        yield from document.iterfind(f"{parent_xpath}/*")

    def _text(self, item: ElementTree.Element | None) -> str:
        """Return the unescaped text of a string item, concatenating any rich text runs."""
        if item is None:
            return ""
        text = item.findtext(f"{self._namespace}t", "")
        for run in item.findall(f"{self._namespace}r"):
            text += run.findtext(f"{self._namespace}t", "")
        return (
            _ESCAPE.sub(lambda match: chr(int(match.group(1), 16)), text)
            if "_x" in text
            else text
        )


def column_number(letters: str) -> int:
    """Convert column letters to a 1-based index, e.g. 'A' to 1 and 'AA' to 27."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
