"""The dimensional model: fact tables, bridge tables and the tables derived from them."""
