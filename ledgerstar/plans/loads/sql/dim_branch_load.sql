SELECT branch_id AS BranchID, branch_name AS BranchName, branch_location AS BranchLocation,
       (length(branch_name) > 100 OR length(branch_location) > 200) IS NOT TRUE AS Fits
FROM src_branch
