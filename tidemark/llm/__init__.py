"""Operations for preparing text corpora: tokenizing, near-duplicate removal, scoring and packing.

`operators` take DataFrames and keep their own interfaces; `queries` applies each of them
to the whole tables below a folder.  Nothing outside this package depends on it.
"""
