"""Graph algorithms for passing networks.

Every algorithm takes ``links``, an edge list with one row per ordered player pair (``src``, ``dst``) and a positive
``weight`` (see ``passnet.graph.links``). Where supported, the ``by`` columns group the links into independent
networks, such as one per match and team, which are all processed in the same job.
"""
