"""Topology analyses of the stored graph, with each address's client and server roles merged.

The analyses read *links* (:func:`fleetweave.topology.links.stored_links`). The underlying algorithms
take plain ``(src, dst)`` edges, handle paths of any length and never collect the graph to the driver.
"""
