"""The warehouse's business rules, implemented as DataFrame transformations."""
