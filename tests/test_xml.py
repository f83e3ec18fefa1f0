"""Test XML parsing against expat using synthetic documents, some intentionally malformed."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetvitals import InputPolicy, health_report
from fleetvitals.functions import markup
from fleetvitals.operators import feeds
from fleetvitals.operators.components import COMPONENTS, COUNTERS, parse_events
from fleetvitals.operators.fields import with_fields
from tests.brute_force.log import Event
from tests.brute_force.snapshots import report
from tests.builders import component, make_log_row, snapshot, table
from tests.compare import assert_same_rows, column, collect_rows

NON_ELEMENT_CONTENT = st.sampled_from(
    [
        "",
        " ",
        "\r\n",
        "a &amp; b > c",
        "<!-- <a> -->",
        "<![CDATA[</a><b>]]>",
        "<?a <b?>",
    ]
)
TAGS = st.sampled_from(["a", "ab", "a-b", "value", "data", "system", "é"])
ATTRIBUTES = st.sampled_from(
    ["", " ", ' name="data"', " x='\"/>' name = 'data'", " x=\"name='data'>\""]
)


def _elements(depth):
    self_closing = st.builds("<{}{}/>".format, TAGS, ATTRIBUTES)
    return self_closing | st.builds(
        "<{0}{1}>{2}</{0} >".format, TAGS, ATTRIBUTES, _content(depth - 1)
    )


def _content(depth):
    return st.lists(
        NON_ELEMENT_CONTENT | _elements(depth) if depth else NON_ELEMENT_CONTENT,
        max_size=4,
    ).map("".join)


EVENTS = st.builds(
    '<event a="1">{}<data name="data">{}<value>{}</value></data>{}</event>'.format,
    *[_content(3)] * 4,
)


@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(EVENTS, min_size=20, max_size=20))
def test_regex_extraction_matches_xml_parser(spark, texts):
    rows = [component("10:00", "", event_data=text) for text in texts]
    extracted_df = table(spark, "raw_events", rows).selectExpr(
        f"{markup.extract_component_name('event_data')} AS name",
        f"{markup.extract_component_children('event_data')} AS children",
    )
    for row, result in zip(rows, collect_rows(extracted_df)):
        first_child = Event(row).value("data").children[:1]
        assert result["name"] == "".join(element.tag for element in first_child)
        assert result["children"] == [
            child.source for e in first_child for child in e.children
        ]


@pytest.mark.parametrize("depth", [5, 50, 500])
def test_parses_nested_elements_with_same_tag_at_any_depth(spark, depth):
    def make_nested_xml(tag):
        return (
            f"<{tag} a='é>'>" * depth
            + f"<!-- </{tag}> -->ü<{tag}/>"
            + f"</{tag}>" * depth
        )

    waits_xml = f"<topWaits>{make_nested_xml('topWaits')}</topWaits>"
    blocking_xml = make_nested_xml("blockingTasks")
    rows = snapshot(
        "10:00", make_nested_xml("n"), waits_xml, " ", "<pendingTasks/>", blocking_xml
    )
    rows += snapshot("10:05", waits_xml, blocking_xml)
    data_tag = '<data name="data">'
    for row, replacement in zip(
        rows,
        [
            make_nested_xml("n") + data_tag,
            data_tag + make_nested_xml("n"),
            make_nested_xml("data") + data_tag,
        ]
        * 3,
    ):
        row["event_data"] = row["event_data"].replace(data_tag, replacement)
    expected = report([Event(row) for row in rows])
    assert [(r["top_waits_list"], r["blocked_process_report"]) for r in expected] == [
        (waits_xml, blocking_xml)
    ] * 2
    strict_policy = InputPolicy(on_malformed="fail")
    assert_same_rows(
        health_report(table(spark, "raw_events", rows), policy=strict_policy), expected
    )


def test_child_element_is_not_parsed_as_attribute(spark):
    xml = (
        "<system><_sqlCpuUtilization>7</_sqlCpuUtilization><_VALUE>8</_VALUE></system>"
    )
    parsed_df = parse_events(table(spark, "raw_events", [component("10:00", xml)]))
    assert parsed_df.select("reason", "system.sql_cpu_utilization").collect() == [
        (None, None)
    ]


def test_parses_attributes_on_separate_lines(spark):
    body = '<data\r\n    name="data"\r\n    type="xml"><value><system/></value></data>'
    events_df = table(
        spark, "raw_events", [make_log_row(feeds.COMPONENT_RESULTS, "10:00", body)]
    )
    assert column(parse_events(events_df), "component") == ["system"]


def test_large_and_deeply_nested_documents_do_not_overflow_stack(spark):
    deep_xml = "".join(f"<n{i}>" for i in range(200)) + "".join(
        f"</n{i}>" for i in range(199, -1, -1)
    )
    wide_xml = "<list>" + '<item a="1">text</item>' * 50_000 + "</list>"
    rows = [
        component("10:00", f"<system>{deep_xml}{wide_xml}{'<x/>' * 20_000}</system>")
    ]
    events_df = table(spark, "raw_events", rows)
    [children] = column(
        events_df.selectExpr(f"{markup.extract_component_children('event_data')} AS c"),
        "c",
    )
    assert children[:2] == [deep_xml, wide_xml] and len(children) == 20_002
    assert column(parse_events(events_df), "reason") == [None]


@pytest.mark.parametrize(
    "components", [COMPONENTS, COUNTERS], ids=["lists read", "lists skipped"]
)
def test_validates_numeric_format_and_range(spark, components):
    make_entry_xml = "<resource><memoryReport name='other'><entry {}/></memoryReport></resource>".format
    cases = {
        '<system pageFaults="2147483647"/>': None,
        '<system pageFaults="2147483648"/>': "bad_number",
        '<system pageFaults="-2147483648" sqlCpuUtilization="2147483648"/>': None,
        '<system sqlCpuUtilization="-9223372036854775808"/>': None,
        '<system sqlCpuUtilization="9223372036854775808"/>': "bad_number",
        '<system pageFaults="+000000000000000000000007" unlisted="x"/>': None,
        '<system pageFaults="&#55;"/>': None,
        '<system pageFaults = "x"/>': "bad_number",
        "<system pageFaults='x'/>": "bad_number",
        '<system pageFaults=""/>': "bad_number",
        '<system pageFaults="7 "/>': "bad_number",
        make_entry_xml('value="n/a"'): "bad_number",
        make_entry_xml("value='12'"): None,
        '<resource><!-- value="x" --><entry value="x"/></resource>': None,
        '<events pageFaults="x"/>': None,
    }
    events_df = table(spark, "raw_events", [component("10:00", xml) for xml in cases])
    assert (
        dict(zip(cases, column(parse_events(events_df, components), "reason"))) == cases
    )


def test_requires_single_well_formed_event_element(spark):
    cases = {
        "<event/>": None,
        '\ufeff<?xml version="1.0"?>\n<!-- a --><event\n/><?b?>\n': None,
        None: "no_data",
        "": "no_data",
        " ": "bad_xml",
        "<event>": "bad_xml",
        "<event/><event/>": "bad_xml",
        "<event/><other/>": "bad_xml",
        "<event />tail": "bad_xml",
        "<events/>": "bad_xml",
        "<Event/>": "bad_xml",
        "<event><a></b></event>": "bad_xml",
        "<event>\ufffd</event>": None,
        "<event>\ufffe</event>": "bad_xml",
        "<event a='\uffff'/>": "bad_xml",
        "<event><a>R&D</a></event>": "bad_xml",
        '<!DOCTYPE event [<!ENTITY a SYSTEM "file:///nowhere">]><event>&a;</event>': "bad_xml",
    }
    events_df = table(
        spark, "raw_events", [component("10:00", "", event_data=xml) for xml in cases]
    )
    assert dict(zip(cases, column(parse_events(events_df), "reason"))) == cases


def test_with_fields_decodes_and_trims_first_value(spark):
    cases = {
        '<data name="message"><value>\n a &lt; <![CDATA[b & c]]>\t</value></data>': "a < b & c",
        '<data name="message"/><data name="message"><value>1</value><value>2</value></data>': "1",
        '<data name="message"><value> </value></data>': None,
        '<data name="message"><value><markup/></value></data>': None,
        '<data name="message"><value>a <b/>c<!-- d --> e</value></data>': "a c e",
        '<data name="Message"><value>x</value></data>': None,
        '<action name="message"><value>x</value></action>': None,
    }
    events_df = table(
        spark,
        "raw_events",
        [make_log_row(feeds.ERRORS, "10:00", body) for body in cases],
    )
    assert column(with_fields(events_df, "message"), "message") == list(cases.values())
