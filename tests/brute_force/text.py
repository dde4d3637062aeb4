"""Reference helpers for parsing URLs, JSON and numbers."""

import json
import re
import string

HOST_CHARACTERS = set(string.ascii_letters + string.digits + "_-.")
INVALID_JSON = object()


def split_url(url):
    """Split a URL into (scheme, host, port, remainder), or return None if it is invalid."""
    url = (url or "").strip(" ")
    scheme, separator, rest = url.partition("://")
    if len(url) > 2048 or set(url) & set(string.whitespace):
        return None
    if not separator or not scheme.isascii() or scheme.lower() not in ("http", "https"):
        return None
    authority = re.split("[/?#]", rest)[0]
    host, colon, port = authority.partition(":")
    if (
        "." not in host
        or not set(host) <= HOST_CHARACTERS
        or (colon and not (port.isascii() and port.isdigit()))
    ):
        return None
    return scheme.lower(), host.lower(), colon + port, rest[len(authority) :]


def url_host(url):
    parts = split_url(url)
    return parts and parts[1]


def url_key(url):
    if not (parts := split_url(url)):
        return None
    scheme, host, port, rest = parts
    if (scheme, port) in (("http", ":80"), ("https", ":443")):
        port = ""
    path, _, query = rest.partition("#")[0].partition("?")
    params = sorted(
        p
        for p in query.split("&")
        if p and p.partition("=")[0] != "ref" and not p.startswith("utm_")
    )
    return f"{scheme}://{host}{port}{path.rstrip('/') or '/'}" + (
        "?" + "&".join(params) if params else ""
    )


def _remove_dot_segments(path):
    """Remove dot segments from an empty or absolute path (RFC 3986, section 5.2.4)."""
    output = []
    while path:
        if path.startswith("/./") or path == "/.":
            path = "/" + path[3:]
        elif path.startswith("/../") or path == "/..":
            path = "/" + path[4:]
            output = output[:-1]
        else:
            output.append(re.match("/?[^/]*", path)[0])
            path = path[len(output[-1]) :]
    return "".join(output)


def resolve(base_url, href):
    """Resolve `href` against `base_url` (RFC 3986, section 5.2.2)."""
    uri_pattern = re.compile(
        r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
    )
    base_scheme, base_authority, base_path, base_query, _ = uri_pattern.fullmatch(
        base_url
    ).groups("")
    scheme, authority, path, query, fragment = uri_pattern.fullmatch(href).groups("")
    if scheme or authority:
        return (
            (scheme or base_scheme)
            + authority
            + _remove_dot_segments(path)
            + query
            + fragment
        )
    if not path:
        return (
            base_scheme + base_authority + base_path + (query or base_query) + fragment
        )
    if not path.startswith("/"):
        path = base_path.rpartition("/")[0] + "/" + path
    return base_scheme + base_authority + _remove_dot_segments(path) + query + fragment


def _reject_constant(constant):
    raise ValueError(constant)


def load_json(text, **options):
    """Parse a JSON document, returning `INVALID_JSON` if it is malformed."""
    try:
        return json.loads(text or "", parse_constant=_reject_constant, **options)
    except ValueError:
        return INVALID_JSON


def get_nested(value, *path, kind=str):
    """Return the value at a key path if its type is `kind`, else None (or an empty list or dict for those types)."""
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    if type(value) is kind:
        return value
    return kind() if kind in (list, dict) else None


def parse_decimal(text):
    return (
        float(text) if re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", text or "") else None
    )


def known(values):
    return [value for value in values if value is not None]
