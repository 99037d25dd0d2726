"""Links of crawled HTML pages, with their targets resolved to full addresses."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.entities import html5
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scheme, authority, path and query of an address without its fragment; each but the path may be missing.
ADDRESS = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?]*))?([^?]*)(?:\?(.*))?", re.DOTALL)
NAMED = re.compile(r"&([A-Za-z][A-Za-z0-9]*)(;?)(=?)")
BLANKS = " \t\n\r\f"


def literal_ampersand(match: re.Match) -> str:
    """Keep the & of a query such as ``?a=1&copy=2``, which browsers do not read as a character reference in an attribute."""
    name, closed, assigned = match.groups()
    known = name + ";" in html5 if closed else name in html5 and not assigned
    return match[0] if known else "&amp;" + match[0][1:]


class LinkParser(HTMLParser):
    """Collects the href of every a element."""

    #: Elements whose content is text, whatever tags it seems to hold.
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp")

    def __init__(self):
        super().__init__()
        self.found: list[str] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            # The first of repeated attributes counts.
            self.found += [value or "" for name, value in attrs if name == "href"][:1]

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        # HTML ignores the slash of <script/>.
        self.handle_starttag(tag, attrs)
        if tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)


def hrefs(html: str) -> list[str]:
    parser = LinkParser()
    parser.feed(NAMED.sub(literal_ampersand, html))
    parser.close()
    return parser.found


def without_dots(path: str) -> str:
    """path with its ``.`` and ``..`` segments carried out."""
    parts = path.split("/")
    out: list[str] = []
    for part in parts:
        if part == ".." and len(out) > 1:
            out.pop()
        elif part not in (".", ".."):
            out.append(part)
    return "/".join(out + [""] if parts[-1] in (".", "..") else out)


def resolved(base: str, href: str) -> str:
    """The address that href means on the page base, both without fragment (RFC 3986, section 5.2)."""
    scheme, host, path, query = ADDRESS.fullmatch(href).groups()
    if scheme is None:
        scheme, base_host, base_path, base_query = ADDRESS.fullmatch(base).groups()
        if host is None:
            host = base_host
            if not path:
                path, query = base_path, base_query if query is None else query
            elif path[0] != "/":
                path = without_dots(("/" if host is not None and not base_path else base_path[: base_path.rfind("/") + 1]) + path)
            else:
                path = without_dots(path)
        else:
            path = without_dots(path)
    else:
        path = without_dots(path)
    return "".join([f"{scheme}:" if scheme else "", f"//{host}" if host is not None else "", path, f"?{query}" if query is not None else ""])


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """One row for each link of each page: ``(src, dst)``, the page's address and the target's, without fragments.

    Only a elements that an HTML parser sees count, so none in comments or scripts, and only http and https targets.
    Repeated links and links of a page to itself stay. Pages without address or text have no links.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [], []
            for base, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for href in hrefs(text):
                    target = resolved(base, href.strip(BLANKS).split("#")[0])
                    if target.lower().startswith(("http:", "https:")):
                        src.append(base)
                        dst.append(target)
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.string()), pa.array(dst, pa.string())], ["src", "dst"])

    return pages.select(page_address(url).alias("src"), F.col(html).alias("html")).where("src IS NOT NULL AND html IS NOT NULL").mapInArrow(run, "src string, dst string")


def page_address(url: str):
    """A page's address without its fragment."""
    return F.substring_index(F.col(url), "#", 1)
