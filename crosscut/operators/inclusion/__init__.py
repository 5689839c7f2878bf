"""Inclusion dependency discovery: find columns whose values are all contained in another column.

The column whose values are looked up is the *dependent* column (``dep``), and the column that contains them is
the *referenced* column (``ref``).
"""
