"""Readers and writers with declared schemas: sales exports, the basket store,
the product catalogue, the rule store and the basket topic."""
