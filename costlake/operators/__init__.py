"""DataFrame transformations that are independent of table storage.

Most are lazy. Those that reuse an intermediate result or must first detect hot keys trigger Spark jobs when called
and materialize their results in shared scratch space.
"""
