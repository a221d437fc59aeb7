"""Laws of the merge and of the jobs, on generated inputs."""

import hashlib

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from metaforge.operators.chat import message_items
from metaforge.operators.semantic import dedupe_fact_loads, yearly_revenue_per_nation
from metaforge.sources.tables import Tables

PATHS = [f"schemes/s/collections/C{i}" for i in range(6)]
text = st.one_of(st.none(), st.sampled_from(["a", "b", "Curated", " x "]))

existing_rows = st.lists(st.tuples(st.sampled_from(PATHS), text, text), max_size=5,
                         unique_by=lambda r: r[0])
incoming_rows = st.lists(st.tuples(st.sampled_from(PATHS), st.sampled_from(["L1", "L2"]),
                                   text), max_size=5, unique_by=lambda r: r[0])

SLOW = settings(max_examples=8, deadline=None, database=None,
                phases=[Phase.explicit, Phase.generate],
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(parts=st.integers(min_value=1, max_value=9))
def test_results_do_not_depend_on_partitioning(spark, sf0001, parts):
    t = Tables(spark, sf0001)
    fact = t.fact_nation_orders.repartition(parts)

    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    assert rows(yearly_revenue_per_nation(fact)) == \
        rows(yearly_revenue_per_nation(t.fact_nation_orders))
    assert rows(dedupe_fact_loads(fact)) == rows(dedupe_fact_loads(t.fact_nation_orders))
    msgs = t.chat_messages.repartition(parts, F.col("sent_at"))
    assert rows(message_items(msgs)) == rows(message_items(t.chat_messages))
