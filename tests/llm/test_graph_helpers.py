import os
import random

import pytest

from filingwake.llm.components import connected_components
from filingwake.llm.staging import stage, workspace
from tests.llm.corpus import smallest_connected
from tests.support import assert_rows_equal


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_of_chain_star_and_isolated_edges(spark, links_per_task):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(100, 150)),
        (7, 7),
        (200, 201),
    ] * 2
    rng.shuffle(edges)
    expected = smallest_connected({node for edge in edges for node in edge}, edges)
    with workspace(spark) as ws:
        result_df = connected_components(
            ws.stage(spark.createDataFrame(edges, "a long, b long")), ws, links_per_task
        )
        assert_rows_equal(
            result_df, [(node, root) for node, root in expected.items() if node != root]
        )


def test_workspace_cleans_up_only_its_own_tables(spark):
    with workspace(spark) as ws:
        result_df = stage(ws.stage(spark.range(5)))
    assert not os.path.exists(ws.folder.removeprefix("file:"))
    assert result_df.count() == 5
