WITH cells AS (
  SELECT * FROM (SELECT "Id", "IsDeleted", "MasterRecordId", "AccountId", "LastName", "FirstName", "Salutation", "MiddleName", "Suffix", "Name", "OtherStreet", "OtherCity", "OtherState", "OtherPostalCode", "OtherCountry", "OtherStateCode", "OtherCountryCode", "OtherLatitude", "OtherLongitude", "OtherGeocodeAccuracy", "OtherAddress", "MailingStreet", "MailingCity", "MailingState", "MailingPostalCode", "MailingCountry", "MailingStateCode", "MailingCountryCode", "MailingLatitude", "MailingLongitude", "MailingGeocodeAccuracy", "MailingAddress", "Phone", "Fax", "MobilePhone", "HomePhone", "OtherPhone", "AssistantPhone", "ReportsToId", "Email", "Title", "Department", "AssistantName", "LeadSource", "Birthdate", "Description", "OwnerId", "HasOptedOutOfEmail", "HasOptedOutOfFax", "DoNotCall", "ActionCadenceId", "ActionCadenceAssigneeId", "ActionCadenceState", "ScheduledResumeDateTime", "ActiveTrackerCount", "CreatedDate", "CreatedById", "LastModifiedDate", "LastModifiedById", "SystemModstamp", "LastActivityDate", "LastCURequestDate", "LastCUUpdateDate", "LastViewedDate", "LastReferencedDate", "EmailBouncedReason", "EmailBouncedDate", "IsEmailBounced", "PhotoUrl", "Jigsaw", "JigsawContactId", "FirstCallDateTime", "FirstEmailDateTime", "Pronouns", "GenderIdentity", "ActivityMetricId", "ContactSource", "TitleType", "DepartmentGroup", "BuyerAttributes", "pi__Needs_Score_Synced__c", "pi__Pardot_Last_Scored_At__c", "pi__campaign__c", "pi__comments__c", "pi__conversion_date__c", "pi__conversion_object_name__c", "pi__conversion_object_type__c", "pi__created_date__c", "pi__first_activity__c", "pi__first_search_term__c", "pi__first_search_type__c", "pi__first_touch_url__c", "pi__grade__c", "pi__last_activity__c", "pi__notes__c", "pi__pardot_hard_bounced__c", "pi__score__c", "pi__url__c", "pi__utm_campaign__c", "pi__utm_content__c", "pi__utm_medium__c", "pi__utm_source__c", "pi__utm_term__c", "Last_Funded__c", "Last_Reassign_Date__c", "Last_Refresh_Date__c", "Last_Submission__c", "Loan_Submissions_All_Time__c", "NMLS_ID__c", "Ownership_Lock_Date__c", "Submissions_Last_30__c", "Type__c", "nvb_Email_Flags__c", "nvb_Email_Result__c", "nvb_Email_Status__c", "nvb_Last_Email_Check__c", "Ownership_Status__c", "nvb_Email_Check__c", "Broker_Approved_Date__c", "Do_Not_Email__c", "Modex_12_Months_Average_Monthly__c", "Modex_12_Months_Average__c", "Modex_12_Months_Count__c", "Modex_12_Months_Sum__c", "Modex_Branch_NMLS_Id__c", "Modex_Company_NMLS_Id__c", "Modex_Company_Name__c", "Modex_Company_Website__c", "Modex_Current_Job__c", "Modex_Employer_Name__c", "Modex_Facebook__c", "Modex_Financial_Services_History__c", "Modex_ID__c", "Modex_Jobs_within_10_years__c", "Modex_Linkedin__c", "Modex_Office_Phone__c", "Modex_Other_Email__c", "Modex_Other_Phone__c", "Modex_Personal_Email__c", "Modex_Score__c", "Modex_Transaction_Summary__c", "Modex_Twitter__c", "Modex_Type__c", "Modex_URL__c", "Modex_Work_Email__c", "Modex_Zillow__c", "Funded_Last_365__c", "pi_Weekly_Greeting__c", "Capitalization_Issue__c", "Phone_Check__c", "Primary_Campaign__c", "Connects__c", "Last_Connect__c", "Non_QM_Avg_Loan_Last_12__c", "Non_QM_Percent_of_Total__c", "Non_QM_Units_Last_12__c", "Non_QM_Volume_Last_12__c", "Lexi_s_Thoughts__c", "Lexi_Score_Number__c", "Case_Safe_ID__c", "Submissions_Last_365__c", "Volume_Rank_LO__c", "Volume_Score_Loan_Originator__c", "Volume_Last_365__c", "Dialpad__IsCreatedFromDialpad__c", "Dialpad__Powerdialer_Assigned_List__c", "Dialpad__Powerdialer_Dialed_List__c", "Dialpad__Powerdialer_Last_Dialed_via__c", "Dialpad__Timezone__c", "Dialpad__TotalNumberOfTimesDialed__c", "Distance__c", "Zoho_LO_ID__c", "Last_Score_Calculation_Date__c", "LexiScoreVersion__c", "Top_Lender__c", "Top_Lender_Volume__c", "Pull_Through__c", "epbLexiScore__c", "Follow_Up_Date__c", "Powerdial__c", "Total_Funded__c", "Total_Funded_Units__c", "Total_Submissions__c", "Knowledge_Rating__c", "Preparedness_Rating__c", "Responsiveness_Rating__c", "MCAE_Company_Name__c" FROM contact_export)
  UNPIVOT INCLUDE NULLS (value FOR "column" IN ("Id", "IsDeleted", "MasterRecordId", "AccountId", "LastName", "FirstName", "Salutation", "MiddleName", "Suffix", "Name", "OtherStreet", "OtherCity", "OtherState", "OtherPostalCode", "OtherCountry", "OtherStateCode", "OtherCountryCode", "OtherLatitude", "OtherLongitude", "OtherGeocodeAccuracy", "OtherAddress", "MailingStreet", "MailingCity", "MailingState", "MailingPostalCode", "MailingCountry", "MailingStateCode", "MailingCountryCode", "MailingLatitude", "MailingLongitude", "MailingGeocodeAccuracy", "MailingAddress", "Phone", "Fax", "MobilePhone", "HomePhone", "OtherPhone", "AssistantPhone", "ReportsToId", "Email", "Title", "Department", "AssistantName", "LeadSource", "Birthdate", "Description", "OwnerId", "HasOptedOutOfEmail", "HasOptedOutOfFax", "DoNotCall", "ActionCadenceId", "ActionCadenceAssigneeId", "ActionCadenceState", "ScheduledResumeDateTime", "ActiveTrackerCount", "CreatedDate", "CreatedById", "LastModifiedDate", "LastModifiedById", "SystemModstamp", "LastActivityDate", "LastCURequestDate", "LastCUUpdateDate", "LastViewedDate", "LastReferencedDate", "EmailBouncedReason", "EmailBouncedDate", "IsEmailBounced", "PhotoUrl", "Jigsaw", "JigsawContactId", "FirstCallDateTime", "FirstEmailDateTime", "Pronouns", "GenderIdentity", "ActivityMetricId", "ContactSource", "TitleType", "DepartmentGroup", "BuyerAttributes", "pi__Needs_Score_Synced__c", "pi__Pardot_Last_Scored_At__c", "pi__campaign__c", "pi__comments__c", "pi__conversion_date__c", "pi__conversion_object_name__c", "pi__conversion_object_type__c", "pi__created_date__c", "pi__first_activity__c", "pi__first_search_term__c", "pi__first_search_type__c", "pi__first_touch_url__c", "pi__grade__c", "pi__last_activity__c", "pi__notes__c", "pi__pardot_hard_bounced__c", "pi__score__c", "pi__url__c", "pi__utm_campaign__c", "pi__utm_content__c", "pi__utm_medium__c", "pi__utm_source__c", "pi__utm_term__c", "Last_Funded__c", "Last_Reassign_Date__c", "Last_Refresh_Date__c", "Last_Submission__c", "Loan_Submissions_All_Time__c", "NMLS_ID__c", "Ownership_Lock_Date__c", "Submissions_Last_30__c", "Type__c", "nvb_Email_Flags__c", "nvb_Email_Result__c", "nvb_Email_Status__c", "nvb_Last_Email_Check__c", "Ownership_Status__c", "nvb_Email_Check__c", "Broker_Approved_Date__c", "Do_Not_Email__c", "Modex_12_Months_Average_Monthly__c", "Modex_12_Months_Average__c", "Modex_12_Months_Count__c", "Modex_12_Months_Sum__c", "Modex_Branch_NMLS_Id__c", "Modex_Company_NMLS_Id__c", "Modex_Company_Name__c", "Modex_Company_Website__c", "Modex_Current_Job__c", "Modex_Employer_Name__c", "Modex_Facebook__c", "Modex_Financial_Services_History__c", "Modex_ID__c", "Modex_Jobs_within_10_years__c", "Modex_Linkedin__c", "Modex_Office_Phone__c", "Modex_Other_Email__c", "Modex_Other_Phone__c", "Modex_Personal_Email__c", "Modex_Score__c", "Modex_Transaction_Summary__c", "Modex_Twitter__c", "Modex_Type__c", "Modex_URL__c", "Modex_Work_Email__c", "Modex_Zillow__c", "Funded_Last_365__c", "pi_Weekly_Greeting__c", "Capitalization_Issue__c", "Phone_Check__c", "Primary_Campaign__c", "Connects__c", "Last_Connect__c", "Non_QM_Avg_Loan_Last_12__c", "Non_QM_Percent_of_Total__c", "Non_QM_Units_Last_12__c", "Non_QM_Volume_Last_12__c", "Lexi_s_Thoughts__c", "Lexi_Score_Number__c", "Case_Safe_ID__c", "Submissions_Last_365__c", "Volume_Rank_LO__c", "Volume_Score_Loan_Originator__c", "Volume_Last_365__c", "Dialpad__IsCreatedFromDialpad__c", "Dialpad__Powerdialer_Assigned_List__c", "Dialpad__Powerdialer_Dialed_List__c", "Dialpad__Powerdialer_Last_Dialed_via__c", "Dialpad__Timezone__c", "Dialpad__TotalNumberOfTimesDialed__c", "Distance__c", "Zoho_LO_ID__c", "Last_Score_Calculation_Date__c", "LexiScoreVersion__c", "Top_Lender__c", "Top_Lender_Volume__c", "Pull_Through__c", "epbLexiScore__c", "Follow_Up_Date__c", "Powerdial__c", "Total_Funded__c", "Total_Funded_Units__c", "Total_Submissions__c", "Knowledge_Rating__c", "Preparedness_Rating__c", "Responsiveness_Rating__c", "MCAE_Company_Name__c"))
)
SELECT "column",
  count(*) FILTER (WHERE value = '') AS empty_cells,
  count(*) FILTER (WHERE value IS NULL) AS missing_cells,
  count(*) FILTER (WHERE value <> '' AND trim(value) = '') AS blank_cells
FROM cells GROUP BY "column"
HAVING count(*) FILTER (WHERE value = '' OR value IS NULL OR trim(value) = '') > 0
