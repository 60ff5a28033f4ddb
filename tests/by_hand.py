"""Naive single-machine reference implementations of the page logic, using the stdlib parser."""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from html.parser import HTMLParser

BLOCK_TAGS = {"p", "h1", "h2", "h3"}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
FIELDS = ("title", "origin", "resume", "transcription")


class _HtmlEventParser(HTMLParser):
    RCDATA_CONTENT_ELEMENTS = ()
    CDATA_CONTENT_ELEMENTS = ("script", "style")

    def __init__(self, html):
        super().__init__()
        self.events = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.events.append(("start", tag, dict(attrs)))

    def handle_startendtag(self, tag, attrs):
        self.events.append(("empty", tag, dict(attrs)))

    def handle_endtag(self, tag):
        self.events.append(("end", tag, None))

    def handle_data(self, data):
        if not self.cdata_elem:
            self.events.append(("text", data, None))


def nested_blocks(html):
    blocks, stack = [], []
    for kind, value, _ in _HtmlEventParser(html).events:
        if kind == "text":
            if all(name != "template" for name, _ in stack):
                for _, texts in stack:
                    texts.append(value)
        elif kind == "end":
            if any(name == value for name, _ in stack):
                while stack.pop()[0] != value:
                    pass
        else:
            element = (value, [])
            if value in BLOCK_TAGS:
                blocks.append(element)
            if kind == "start" and value not in VOID_TAGS:
                stack.append(element)
    return [(name, "".join(texts).strip()) for name, texts in blocks]


def flat_blocks(html):
    blocks, current_texts, template_depth = [], [], 0
    for kind, value, _ in _HtmlEventParser(html).events:
        if kind != "text" and value == "template":
            template_depth = max(
                0, template_depth + {"start": 1, "empty": 0, "end": -1}[kind]
            )
        elif template_depth:
            continue
        elif kind == "text":
            current_texts.append(value)
        elif kind == "end":
            if value in BLOCK_TAGS | {"article", "body", "div", "footer"}:
                current_texts = []
        elif value in BLOCK_TAGS:
            current_texts = []
            blocks.append((value, current_texts))
    return [(name, "".join(texts).strip()) for name, texts in blocks]


def page_text(html):
    return "".join(text + "\n" for _, text in nested_blocks(html))


def headline_and_lead(html):
    non_empty_blocks = [block for block in nested_blocks(html) if block[1]]
    for i, (tag, text) in enumerate(non_empty_blocks):
        if tag == "h1":
            return text, (
                non_empty_blocks[i + 1][1] if i + 1 < len(non_empty_blocks) else None
            )
    return None, None


def attribute_values(html, tag, attribute):
    return [
        attributes[attribute] or ""
        for kind, name, attributes in _HtmlEventParser(html).events
        if kind in ("start", "empty") and name == tag and attribute in attributes
    ]


_URL_PATTERN = re.compile(
    r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def _remove_dot_segments(path):
    """Remove dot segments from an empty or absolute path (RFC 3986, section 5.2.4)."""
    output = []
    while path:
        if path.startswith("/./") or path == "/.":
            path = "/" + path[3:]
        elif path.startswith("/../") or path == "/..":
            path, output = "/" + path[4:], output[:-1]
        else:
            segment = re.match("/?[^/]*", path).group()
            path = path[len(segment) :]
            output = [*output, segment]
    return "".join(output)


def resolve(base_url, href):
    """Resolve `href` against `base_url` (RFC 3986, section 5.2.2)."""
    scheme, authority, path, query, fragment = _URL_PATTERN.fullmatch(href).groups()
    base_scheme, base_authority, base_path, base_query, _ = _URL_PATTERN.fullmatch(
        base_url
    ).groups()
    if scheme or not href:
        return href or base_url
    if authority is None and not path:
        path = base_path
        query = base_query if query is None else query
    elif authority is None and not path.startswith("/"):
        path = _remove_dot_segments(
            (base_path[: base_path.rfind("/") + 1] or "/") + path
        )
    else:
        path = _remove_dot_segments(path)
    return f"{base_scheme}:{authority or base_authority}{path}{query or ''}{fragment or ''}"


def extract_image_urls(fetch):
    sources = filter(None, attribute_values(fetch["html"], "img", "src"))
    return [
        url for src in sources if (url := resolve(fetch["url"], src)).startswith("http")
    ]


def extract_links(fetch):
    targets = [
        resolve(fetch["url"], href)
        for href in attribute_values(fetch["html"], "a", "href")
    ]
    return [
        (pos, target)
        for pos, target in enumerate(targets, 1)
        if target.startswith("http")
    ]


def deduplicate_and_sort_fetches(fetches):
    """Deduplicate fetches by `fetch_id` and sort them oldest first."""
    fetches_by_id = {fetch["fetch_id"]: fetch for fetch in fetches}
    return sorted(
        fetches_by_id.values(),
        key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]),
    )


def filter_fetches_with_body(fetches):
    return [
        fetch
        for fetch in deduplicate_and_sort_fetches(fetches)
        if fetch["html"] is not None
    ]


def articles(fetches):
    return [
        fetch
        for fetch in filter_fetches_with_body(fetches)
        if "noticia" in fetch["url"]
    ]


def get_latest_pages(fetches):
    return {fetch["url"]: fetch for fetch in filter_fetches_with_body(fetches)}


def build_link_graph(fetches):
    return {
        url: {target for _, target in extract_links(page)}
        for url, page in get_latest_pages(fetches).items()
    }


def extract_all_links(fetches):
    """Return one row per link, containing the fetch's fields plus `pos` and `target`."""
    return [
        {**fetch, "pos": pos, "target": target}
        for fetch in filter_fetches_with_body(fetches)
        for pos, target in extract_links(fetch)
    ]


def host_of(url):
    return re.split("[/?#]", url.partition("://")[2])[0].lower()


def traverse_links(seed, graph):
    """Map each URL reachable from a crawl seed to its maximum remaining depth."""
    remaining_depth = 1 if seed["max_depth"] is None else seed["max_depth"]
    frontier, visited = {seed["url"]}, {}
    while frontier and remaining_depth >= 1:
        visited.update(dict.fromkeys(frontier, remaining_depth))
        frontier = {
            target for url in frontier for target in graph.get(url, ())
        } - visited.keys()
        remaining_depth -= 1
    return visited


def compute_frontier(seeds, graph):
    """Map each reachable URL to its maximum remaining depth and the lowest seed ID achieving it."""
    best_by_url = {}
    for seed in sorted(seeds, key=lambda seed: seed["start_id"]):
        for url, remaining_depth in traverse_links(seed, graph).items():
            if url not in best_by_url or remaining_depth > best_by_url[url][0]:
                best_by_url[url] = (remaining_depth, seed["start_id"])
    return best_by_url


def crawled_bodies(seeds, fetches):
    """Group the crawled article pages by HTML body, with each group sorted by URL."""
    pages = get_latest_pages(fetches)
    frontier = compute_frontier(seeds, build_link_graph(fetches))
    article_pages = (
        pages[url] for url in sorted(frontier) if url in pages and "noticia" in url
    )
    return group_by(article_pages, lambda page: page["html"])


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def landing_key(html):
    return f"unprocessed/{sha256(html)}.html"


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def visible_files(objects, *folders, suffix=""):
    """List non-hidden objects directly under `folders`, with `folder`, `name` and decoded `html`."""
    files = []
    for obj in objects:
        folder, _, name = obj["object_key"].rpartition("/")
        if folder in folders and name.endswith(suffix) and name[0] not in "._":
            html = obj["body"].decode(errors="replace")
            files.append({**obj, "folder": folder, "name": name, "html": html})
    return files


def page_files(objects, *folders):
    return visible_files(objects, *folders, suffix=".html")


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_json(text):
    return json.loads(text, parse_constant=_reject_json_constant)


def validate_response(response):
    """Return a complete response's validation status and, if valid, its four text fields."""
    try:
        parsed = parse_json(response)
    except ValueError:
        return "not_json", None
    if not isinstance(parsed, dict):
        return "not_object", None
    texts = tuple(
        parsed.get(key) for key in ("title", "news_origin", "resume", "transcription")
    )
    return (
        ("valid", texts)
        if all(isinstance(t, str) for t in texts)
        else ("bad_field", None)
    )


def get_latest_valid_records(calls, chunks):
    """Map each file name to the four text fields from its latest valid call."""
    chunks_by_call = group_by(chunks, lambda chunk: chunk["call_id"])
    records_by_file = {}
    for call in sorted(calls, key=lambda call: (call["called_at"], call["call_id"])):
        texts = {
            chunk["chunk_no"]: chunk["chunk_text"]
            for chunk in chunks_by_call[call["call_id"]]
        }
        ordered_texts = [texts.get(chunk_no) for chunk_no in range(len(texts))]
        if call["call_error"] is None and ordered_texts and None not in ordered_texts:
            if record := validate_response("".join(ordered_texts))[1]:
                records_by_file[call["file_name"]] = record
    return records_by_file
