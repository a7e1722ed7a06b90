"""Report operators.  Each takes DataFrames and an explicit ``as_of`` date and
returns a DataFrame; none reads, writes, collects or caches."""
