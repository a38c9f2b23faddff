"""Split the stored graph into one document per application, small enough for its owners to open."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode

from fleetweave.functions.vertices import client_name, server_name
from fleetweave.operators.inventory import build_owner_lookup, enrich_endpoints
from fleetweave.sinks.gexf import write_gexf_collection
from fleetweave.storage.scratch import materialize


def write_application_graphs(links: DataFrame, inventory: DataFrame, path: str) -> str:
    """Write a GEXF document of the links involving each application and return the output folder."""
    enriched = enrich_endpoints(
        links, build_owner_lookup(inventory, "application"), "application", "left"
    )
    applications = array_distinct(array("client_application", "server_application"))
    edges = enriched.select(
        explode(applications).alias("title"),
        client_name("client").alias("src_name"),
        server_name("server").alias("dst_name"),
        "label",
    )
    return write_gexf_collection(
        materialize(edges.filter(col("title").isNotNull())), path
    )
