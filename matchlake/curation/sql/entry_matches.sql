-- A typed match for every JSON entry that the input lists.
SELECT * FROM {{typed_matches of entry_texts of input}}
