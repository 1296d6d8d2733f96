SELECT * FROM pair_members
