"""DataFrame operators that turn raw events into snapshots, detail tables and the report."""
