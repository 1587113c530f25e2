SELECT ref_id, sequence, length, label, collected_on, added_on, accession FROM panel
