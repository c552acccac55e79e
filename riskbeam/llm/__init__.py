"""Jobs that prepare text corpora for language-model training.

Every operator takes a DataFrame and the names of its id and text columns,
reads only those columns, and treats a missing text as an empty one. Modules
end with the query functions ``(spark, data_dir)`` that apply an operator to a
whole table.
"""
