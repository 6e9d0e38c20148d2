"""DataFrame transformations for the order review.

An *export* is the whole open backlog on one day, an *item* is one position of a sales document, and a
*line* is one row of an export; an item delivered in instalments has several lines. Operators process any
number of exports at once. Where they take a ``scope``, those columns, such as ``branch_id``, are extra
grouping and join keys that keep exports from different sources separate.
"""
