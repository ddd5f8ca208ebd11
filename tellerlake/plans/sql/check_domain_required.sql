SELECT row_id, branch_type, is_valid_branch_type FROM judged_branches
