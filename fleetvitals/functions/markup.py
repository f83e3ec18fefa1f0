"""Extract XML element order and exact source text, neither of which ``from_xml`` exposes.

The raw event XML is scanned by skipping whole elements, so similar tags in comments, in CDATA or
deeper in the tree never match. An element with no descendant of the same name ends at the first
matching end tag, so a single regex can find it. When the regex is not sufficient, a fallback
tokenizes the XML and tracks depth, which supports arbitrary nesting.

The XML is assumed to be well-formed, which the parser validates. The builders take and return
SQL expression strings.
"""

from fleetvitals.functions.text import let, quote, struct

# A non-tag token (text, CDATA, comment or processing instruction), and a sequence of zero or more.
_NON_TAG_TOKEN = r"[^<]+|<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>"
_NON_TAG_CONTENT = rf"(?>{_NON_TAG_TOKEN})*+"
_NAME = r"[^\s/>]++"
# Matches the rest of a start tag after the element name. Attribute values may contain ">".
_REST_OF_TAG = r"""(?=[\s/>])(?>[^>"']+|"[^"]*"|'[^']*')*+>"""
# Asserts that the preceding start tag is not self-closing.
_HAS_CONTENT = r"(?<!/>)"
# Skips other attributes after the element name, up to the opening quote of the "name" attribute.
_UP_TO_NAME = r"""(?>\s++(?!name[\s=])[^"'>]+(?:"[^"]*"|'[^']*'))*+\s+name\s*=\s*"""
_DATA_START = rf"""<data(?={_UP_TO_NAME}.data["'])"""
_VALUE_START = r"<value(?=[\s/>])"

# SQL expressions over the current XML token, "piece", which is a tag or non-tag content.
_IS_START_TAG = (
    "(startswith(piece, '<') AND substring(piece, 2, 1) NOT IN ('/', '!', '?'))"
)
_DEPTH_CHANGE = f"IF(startswith(piece, '</'), -1, int({_IS_START_TAG} AND NOT endswith(piece, '/>')))"


def extract_event_name(event: str) -> str:
    """Extract the ``name`` attribute of the event's start tag, or an empty string if absent."""
    pattern = rf"""\A<event{_UP_TO_NAME}(["'])(.*?)\1"""
    return f"regexp_extract({event}, {quote(pattern)}, 2)"


def extract_component_name(event: str) -> str:
    """Extract the name of the first element in the event's ``data`` value, or an empty string."""
    pattern = rf"(?s){_component_prefix_pattern()}<(?<result>{_NAME})"
    match_expr = (
        f"regexp_extract({event}, {quote(pattern)}, {_get_result_group_index(pattern)})"
    )
    fallback_expr = (
        f"regexp_extract({_substring_from_component(event)}, {quote(f'<({_NAME})')}, 1)"
    )
    return let("matched", match_expr, f"IF(matched = '', {fallback_expr}, matched)")


def extract_component_children(event: str) -> str:
    """Extract the raw XML of each child element of the event's component, in document order."""
    return _children(
        event, _component_prefix_pattern(), _substring_from_component(event)
    )


def children(element: str) -> str:
    """Extract the raw XML of each child element from the XML string ``element``."""
    return _children(element, r"\A", element)


def find_first_element(elements: str, name: str) -> str:
    """Return the first XML string in the array ``elements`` whose tag name is ``name``."""
    start_tag_pattern = quote(rf"\A<{name}[\s/>]")
    return f"get(filter({elements}, source -> left(source, {len(name) + 2}) RLIKE {start_tag_pattern}), 0)"


def _children(xml: str, prefix_pattern: str, xml_from_parent: str) -> str:
    """Extract child elements by regex, falling back to depth tracking if it stops early.

    The regex matches each child in turn, then an empty string before the parent's end tag.
    """
    parent_start = rf"{prefix_pattern}<{_NAME}{_REST_OF_TAG}{_HAS_CONTENT}"
    previous_match_end = r"\G(?!\A)"
    pattern = rf"(?s)(?:{parent_start}|{previous_match_end}){_NON_TAG_CONTENT}(?<result>{_flat_element_pattern('child')}|(?=</))"
    match_expr = f"regexp_extract_all({xml}, {quote(pattern)}, {_get_result_group_index(pattern)})"
    fallback_expr = let("parent", xml_from_parent, _extract_children_by_depth("parent"))
    reached_end = "array_contains(matched, '') IS NOT FALSE"
    return let(
        "matched",
        match_expr,
        f"IF({reached_end}, array_remove(matched, ''), {fallback_expr})",
    )


def _component_prefix_pattern() -> str:
    """Build a regex from an event's start into the value of its first ``data[@name="data"]``."""
    data_prefix = _child_prefix_pattern(_DATA_START, "sibling")
    value_prefix = _child_prefix_pattern(_VALUE_START, "skipped")
    return rf"\A{_NON_TAG_CONTENT}<event{_REST_OF_TAG}{data_prefix}{value_prefix}{_NON_TAG_CONTENT}"


def _child_prefix_pattern(start_tag_pattern: str, group_name: str) -> str:
    preceding_siblings = rf"(?>{_NON_TAG_CONTENT}(?!{start_tag_pattern}){_flat_element_pattern(group_name)})*+"
    return rf"{preceding_siblings}{_NON_TAG_CONTENT}{start_tag_pattern}{_REST_OF_TAG}{_HAS_CONTENT}"


def _flat_element_pattern(group_name: str) -> str:
    """Build a regex for an element with no descendant of the same name.

    The tag name is captured in the group ``group_name``.
    """
    content = rf"(?>{_NON_TAG_TOKEN}|<(?!/?\k<{group_name}>[\s/>]))*+"
    return rf"<(?<{group_name}>{_NAME}){_REST_OF_TAG}(?>(?<=/>)|{content}</[^>]*>)"


def _substring_from_component(event: str) -> str:
    """Return the event XML from its component onward, or an empty string if it has none."""
    is_data, is_value = (
        f"piece RLIKE {quote('^' + tag)}" for tag in (_DATA_START, _VALUE_START)
    )
    phase = f"""CASE WHEN walk.place = 'value' THEN IF(startswith(piece, '</'), 'none', 'value')
                     WHEN walk.depth = 1 THEN IF({is_data}, 'data', 'elsewhere')
                     WHEN walk.depth = 2 AND walk.place = 'data' AND {is_value}
                         THEN IF(endswith(piece, '/>'), 'none', 'value')
                     ELSE walk.place
                END"""
    next_state = (
        f"struct(walk.depth + {_DEPTH_CHANGE}, walk.position + length(piece), {phase})"
    )
    step = f"""CASE WHEN walk.place IN ('found', 'none') THEN walk
                    WHEN walk.place = 'value' AND {_IS_START_TAG}
                        THEN {_build_scan_state("struct(0, walk.position, 'found')")}
                    ELSE {_build_scan_state(next_state)}
               END"""
    remaining_xml = f"IF(walk.place = 'found', substring({event}, walk.position), '')"
    return _aggregate_xml_tokens(
        event, _build_scan_state("struct(0, 1, 'elsewhere')"), step, remaining_xml
    )


def _build_scan_state(fields: str) -> str:
    return f"CAST({fields} AS struct<depth: int, position: int, place: string>)"


def _extract_children_by_depth(parent: str) -> str:
    """Extract the children of the element at the start of ``parent`` by tracking nesting depth."""
    depth = f"walk.depth + {_DEPTH_CHANGE}"
    end = "walk.position + octet_length(piece)"
    start = "IF(walk.depth = 1, walk.position, walk.start)"
    is_child_end = (
        f"{depth} = 1 AND IF(walk.depth = 1, {_IS_START_TAG}, walk.depth = 2)"
    )
    child = f"string(substring(bytes, {start}, {end} - {start}))"
    collected_children = (
        f"IF({is_child_end}, concat(walk.found, array({child})), walk.found)"
    )
    next_state = struct(
        {"depth": depth, "position": end, "start": start, "found": collected_children}
    )
    step = f"IF(walk.depth = 0 AND walk.position > 1, walk, {next_state})"
    empty_array = "CAST(array() AS array<string>)"
    initial_state = struct(
        {"depth": "0", "position": "1", "start": "1", "found": empty_array}
    )
    return let(
        "bytes",
        f"binary({parent})",
        _aggregate_xml_tokens(parent, initial_state, step, "walk.found"),
    )


def _aggregate_xml_tokens(xml: str, initial_state: str, step: str, result: str) -> str:
    pattern = quote(rf"(?s){_NON_TAG_TOKEN}|</?{_NAME}{_REST_OF_TAG}|.+")
    tokens = f"regexp_extract_all({xml}, {pattern}, 0)"
    return f"aggregate({tokens}, {initial_state}, (walk, piece) -> {step}, walk -> {result})"


def _get_result_group_index(pattern: str) -> int:
    """Return the index of the ``result`` capture group; Spark only references groups by index."""
    prefix = pattern.partition("(?<result>")[0]
    return 1 + prefix.count("(?<") - prefix.count("(?<=") - prefix.count("(?<!")
